-- uses: settled_loans
SELECT
    issue_year,
    grade,
    count(*) AS row_count,
    sum(funded_amnt) AS funded,
    sum(if(is_default = 0, total_pymnt::DOUBLE - funded_amnt, 0)) AS paid_net,
    sum(if(is_default = 1, total_pymnt::DOUBLE - funded_amnt, 0)) AS defaulted_net,
    100 * (paid_net + defaulted_net) / funded AS return_pct
FROM settled_loans
WHERE grade IS NOT NULL AND total_pymnt IS NOT NULL AND funded_amnt > 0
GROUP BY issue_year, grade
