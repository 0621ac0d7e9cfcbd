-- uses: parsed_loans
SELECT is_default, count(*) AS row_count FROM parsed_loans GROUP BY is_default
