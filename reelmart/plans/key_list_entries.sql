-- Stripped keys with their 0-based position by list, then line.
SELECT list_name, line_no, key, position FROM {{_key_entries}}
