-- uses: parsed_loans
WITH attempts ("column", value, failed) AS (
    SELECT 'int_rate', stripped.int_rate, int_rate IS NULL FROM parsed_loans
    UNION ALL SELECT 'revol_util', stripped.revol_util, revol_util IS NULL FROM parsed_loans
    UNION ALL SELECT 'issue_d', stripped.issue_d, issue_d IS NULL FROM parsed_loans
    UNION ALL SELECT 'last_pymnt_d', stripped.last_pymnt_d, last_pymnt_d IS NULL FROM parsed_loans
    UNION ALL SELECT 'last_credit_pull_d', stripped.last_credit_pull_d, last_credit_pull_d IS NULL FROM parsed_loans
    UNION ALL SELECT 'earliest_cr_line', stripped.earliest_cr_line, earliest_cr_line IS NULL FROM parsed_loans
    UNION ALL SELECT 'emp_length', stripped.emp_length, emp_length_num IS NULL FROM parsed_loans
    UNION ALL SELECT 'term', stripped.term, term_months IS NULL FROM parsed_loans
)
SELECT "column", value, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY "column") AS share_pct
FROM attempts
WHERE value IS NOT NULL
GROUP BY "column", value, failed
QUALIFY failed
