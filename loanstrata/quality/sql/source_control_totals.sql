-- uses: export_records, export_rows
WITH loans AS (
    SELECT file_id, count(*) AS loans, sum(funded_amnt) AS funded FROM export_rows WHERE is_loan GROUP BY file_id
),
footers AS (
    SELECT
        file_id,
        split_part(counted.line_text, ': ', 2) AS loans_text,
        split_part(summed.line_text, ': ', 2) AS funded_text
    FROM export_records AS counted JOIN export_records AS summed USING (file_id)
    WHERE counted.from_end = 2 AND counted.from_start > 1 AND summed.from_end = 1
        AND regexp_full_match(counted.line_text, 'Loans in this export: -?\d{1,18}')
        AND regexp_full_match(summed.line_text, 'Funded in this export: -?\d{1,18}')
)
SELECT
    file_id,
    coalesce(loans, 0) AS loans_read,
    coalesce(funded, 0) AS funded_read,
    loans_text::BIGINT AS declared_loans,
    funded_text::BIGINT AS declared_funded,
    CASE
        WHEN declared_loans IS NULL THEN 'no_footer'
        WHEN loans_read = declared_loans AND abs(funded_read - declared_funded) < 1 THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM (SELECT DISTINCT file_id FROM loan_csv_lines)
LEFT JOIN loans USING (file_id)
LEFT JOIN footers USING (file_id)
