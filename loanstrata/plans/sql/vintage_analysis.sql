-- uses: settled_loans
SELECT
    issue_year || '-Q' || issue_quarter AS vintage_quarter,
    grade,
    count(id) AS cohort_size,
    sum(is_default)::BIGINT AS total_defaults,
    avg(int_rate) AS avg_int_rate,
    avg(loan_amnt) AS avg_loan_amnt,
    coalesce(sum(funded_amnt), 0) AS total_exposure,
    round_even(total_defaults / nullif(cohort_size, 0) * 100 * 100, 0) / 100 AS default_rate
FROM settled_loans
WHERE grade IS NOT NULL
GROUP BY vintage_quarter, grade
