"""Column expressions used by the jobs. Every function returns a Spark ``Column``
built from built-in functions, so it stays inside whole-stage code generation."""

from reelmart.functions.text import (
    batch_file_name, digits_only, drop_trailing_cr, is_true_flag, null_if, split_list,
    strip_whitespace, year_prefix,
)
from reelmart.functions.numbers import (
    digits_to_integer, lenient_integer, plain_decimal, plain_integer, to_float32,
    number_text,
)
from reelmart.functions.json import (
    field_text, is_json_object, is_json_text, json_array_fields, json_fields, parse_json_text, to_payload,
)
from reelmart.functions.dates import format_run_date, path_run_date, utc_date

__all__ = [
    "batch_file_name", "digits_only", "drop_trailing_cr", "is_true_flag", "null_if", "split_list",
    "strip_whitespace", "year_prefix", "digits_to_integer", "lenient_integer", "plain_decimal",
    "plain_integer", "to_float32", "number_text", "field_text", "is_json_object",
    "is_json_text", "json_array_fields", "json_fields", "parse_json_text", "to_payload", "format_run_date", "path_run_date", "utc_date",
]
