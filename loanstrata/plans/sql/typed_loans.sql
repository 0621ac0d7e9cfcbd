-- The usable loans before any gap is filled.
-- uses: parsed_loans
SELECT * EXCLUDE (stored, stripped)
FROM parsed_loans
WHERE loan_amnt IS NOT NULL AND loan_status IS NOT NULL AND issue_d IS NOT NULL
