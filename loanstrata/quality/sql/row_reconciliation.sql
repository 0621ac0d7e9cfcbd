-- uses: parsed_loans, typed_loans
SELECT
    count(*) AS rows_in,
    (SELECT count(*) FROM typed_loans) AS rows_out,
    count(*) - (SELECT count(*) FROM typed_loans) AS rows_dropped,
    count(*) - count(loan_amnt) AS missing_amount,
    count(*) - count(loan_status) AS missing_status,
    count(*) - count(issue_d) AS missing_issue_date
FROM parsed_loans
