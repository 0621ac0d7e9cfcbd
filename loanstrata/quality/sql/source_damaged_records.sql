-- uses: export_records
SELECT
    file_id,
    record.line_no,
    CASE
        WHEN record.line_text = header.line_text THEN 'repeated_header'
        WHEN len(record.fields) < len(header.fields) THEN 'too_few_fields'
        WHEN len(record.fields) > len(header.fields) THEN 'too_many_fields'
    END AS fault,
    len(header.fields)::INTEGER AS expected_fields,
    len(record.fields)::INTEGER AS found_fields
FROM export_records AS record JOIN export_records AS header USING (file_id)
WHERE header.from_start = 1 AND record.from_start > 1 AND record.from_end > 2 AND fault IS NOT NULL
