-- Every export line with its UTC landing date.
SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS run_date, file_name, line_no, line FROM credit_lines
