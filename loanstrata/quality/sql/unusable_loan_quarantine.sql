-- uses: parsed_loans
SELECT
    stored.*,
    CASE
        WHEN loan_amnt IS NULL THEN 'missing_amount'
        WHEN loan_status IS NULL THEN 'missing_status'
        WHEN stored.issue_d IS NULL THEN 'missing_issue_date'
        WHEN issue_d IS NULL THEN 'bad_issue_date'
    END AS reason
FROM parsed_loans
WHERE reason IS NOT NULL
