-- The non-blank lines of the exports, with their fields and their place from either end of the file.
SELECT
    file_id,
    line_no,
    line_text,
    row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS from_start,
    row_number() OVER (PARTITION BY file_id ORDER BY line_no DESC) AS from_end,
    [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM loan_csv_lines
WHERE NOT regexp_full_match(line_text, '[ \t\r]*')
