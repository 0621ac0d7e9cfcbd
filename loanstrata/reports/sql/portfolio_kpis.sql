-- uses: settled_loans
SELECT
    count(id) AS total_loans,
    coalesce(sum(funded_amnt), 0) AS total_funded,
    count(*) FILTER (is_default = 1) AS total_defaults,
    round_even(total_defaults / nullif(total_loans, 0) * 100 * 100, 0) / 100 AS default_rate,
    avg(int_rate) AS avg_int_rate,
    avg(loan_amnt) AS avg_loan_amnt
FROM settled_loans
