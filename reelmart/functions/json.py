"""JSON expressions: text fields of objects of any size, and documents as VARIANT.

Lookup answers and batch records hold text and may be very large, so
:func:`json_fields` and :func:`json_array_fields` read only the fields asked for. Listing
pages hold numbers and nested results and are parsed with ``try_parse_json`` (null when
the text is not JSON), which keeps the whole shape of a document but reads 128 MiB at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelmart.functions.text import ColumnOrName, _col

#: Settings with which ``from_json`` takes only standard JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}


def parse_json_text(c: ColumnOrName) -> Column:
    """Parse JSON text into a VARIANT; null for null or unreadable text.

    The parser stops after the first value, so the text is also read as the only element
    of an array and as the value of a key: anything after the value makes both unreadable
    or adds an element. Objects that repeat a key need the setting
    ``spark.sql.variant.allowDuplicateKeys``, which reading a table turns on."""
    text = _col(c)
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    keyed = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when((F.size(elements) == 1) & keyed.isNotNull(), F.get(elements, F.lit(0)))


def is_json_text(c: ColumnOrName) -> Column:
    """True when the text is one whole JSON value, of any size.

    The text is read, without being kept, as the value of a key and as the only element of
    an array. Both reach the key behind it only if nothing follows the value."""
    reaches_end = lambda before, after: F.coalesce(F.from_json(
        F.concat(F.lit(before), _col(c), F.lit(after)), "done int", _STRICT)["done"] == 1, F.lit(False))
    return reaches_end('{"value":', ',"done":1}') & reaches_end('{"value":[', '],"done":1}')


#: Put around a number so that Spark reads its digits as text; this code point is never part of one.
_MARK = "\ufdd0"
_NUMBER = "-?[0-9][0-9.eE+-]*"
#: Strings and whatever else precedes the next number. Every match starts where the last one ended.
_BEFORE_NUMBER = r'''(?s)\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-])*+)'''


def _with_literal_numbers(text: Column) -> Column:
    """JSON text with its numbers as marked strings. Spark would write 7.50 as 7.5."""
    marked = F.regexp_replace(text, F.lit(f"{_BEFORE_NUMBER}({_NUMBER})"), F.lit(f'$1"{_MARK}$2{_MARK}"'))
    return F.when(text.rlike(rf"[:\[,]\s*{_NUMBER}"), marked).otherwise(text)


def _literal(value: Column) -> Column:
    """A value that was read from marked text, as it stood there."""
    return F.when(value.contains(_MARK), F.regexp_replace(value, f'"?{_MARK}({_NUMBER}){_MARK}"?', "$1")).otherwise(value)


def _starts_with(text: Column, bracket: str) -> Column:
    return text.rlike(rf"^[ \t\r\n]*\{bracket}")


def json_fields(c: ColumnOrName, keys: Sequence[str]) -> Column:
    """The values under ``keys`` (exact, case-sensitive) of a text that is one JSON object of
    any size, as a struct of texts; null for any other text.

    A string is taken verbatim, JSON null or a missing key is null, and any other value is
    its JSON text, numbers with all their digits. Of a repeated key the last value counts."""
    text = _col(c)
    names = list(dict.fromkeys(keys))
    record = F.from_json(_with_literal_numbers(text), StructType([StructField(k, StringType()) for k in names]), _STRICT)
    # Generated, so that the record is read once and not for each field.
    return F.when(_starts_with(text, "{") & is_json_text(text), F.transform(
        F.array(record), lambda r: F.struct(*[_literal(r[k]).alias(k) for k in names]))[0])


def json_array_fields(c: ColumnOrName, keys: Sequence[str]) -> Column:
    """The elements of a text that is one JSON array, each as the struct of :func:`json_fields`,
    null where an element is not an object; null for any text that is not an array. Elements
    are parsed one by one, so VARIANT's size limit holds for each of them and not for the text."""
    text = _col(c)
    elements = F.from_json(_with_literal_numbers(text), "array<variant>", _STRICT)
    fields = lambda e: F.when(is_json_object(e), F.struct(*[_literal(field_text(e, k)).alias(k) for k in dict.fromkeys(keys)]))
    return F.when(_starts_with(text, "[") & is_json_text(text), F.transform(elements, fields))


def is_json_object(v: ColumnOrName) -> Column:
    """True when the VARIANT holds a JSON object."""
    return F.coalesce(F.schema_of_variant(_col(v)).startswith("OBJECT"), F.lit(False))


def array_elements(v: ColumnOrName) -> Column:
    """The elements of a JSON array as ``array<variant>``; null for anything else."""
    return F.try_variant_get(_col(v), "$", "array<variant>")


def field_text(v: ColumnOrName, key: str) -> Column:
    """The value under ``key`` (exact, case-sensitive) as text: a string verbatim,
    JSON null or a missing key as null, and any other value as its JSON text."""
    path = "$['" + key.replace("'", "\\'") + "']"
    return F.try_variant_get(_col(v), path, "string")


def to_payload(records: ColumnOrName) -> Column:
    """Encode a struct or an array of structs as JSON text, writing null fields
    explicitly rather than dropping them."""
    return F.to_json(_col(records), {"ignoreNullFields": "false"})
