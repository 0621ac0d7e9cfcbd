-- uses: settled_loans
SELECT
    issue_year,
    issue_quarter,
    issue_month,
    count(id) AS total_loans,
    coalesce(sum(funded_amnt), 0) AS total_funded,
    avg(loan_amnt) AS avg_loan_amnt,
    avg(int_rate) AS avg_int_rate,
    avg(dti) AS avg_dti,
    avg(fico_mid) AS avg_fico_mid,
    sum(is_default)::BIGINT AS total_defaults,
    round_even(total_defaults / nullif(total_loans, 0) * 100 * 100, 0) / 100 AS default_rate,
    CASE
        WHEN total_defaults = 0 THEN NULL
        WHEN sum(funded_amnt) FILTER (is_default = 1) > 0
            THEN coalesce(sum(recoveries) FILTER (is_default = 1), 0) / sum(funded_amnt) FILTER (is_default = 1) * 100
        ELSE 0
    END AS avg_recovery_rate
FROM settled_loans
GROUP BY issue_year, issue_quarter, issue_month
