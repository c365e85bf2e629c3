SELECT list_name, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS key,
       row_number() OVER (ORDER BY list_name, line_no) - 1 AS position
FROM key_lines
