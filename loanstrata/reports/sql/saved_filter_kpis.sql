-- uses: settled_loans
SELECT
    filter_id,
    count(id) AS total_loans,
    coalesce(sum(funded_amnt), 0) AS total_funded,
    count(*) FILTER (is_default = 1) AS total_defaults,
    round_even(total_defaults / nullif(total_loans, 0) * 100 * 100, 0) / 100 AS default_rate,
    avg(int_rate) AS avg_int_rate,
    avg(loan_amnt) AS avg_loan_amnt
FROM report_filters
LEFT JOIN settled_loans
    ON (coalesce(len(grades), 0) = 0 OR list_contains(grades, grade))
    AND (coalesce(len(states), 0) = 0 OR list_contains(states, addr_state))
    AND (coalesce(len(purposes), 0) = 0 OR list_contains(purposes, purpose))
    AND issue_d BETWEEN coalesce(issued_from, issue_d) AND coalesce(issued_to, issue_d)
    AND (min_amount IS NULL OR isnan(min_amount) OR loan_amnt >= min_amount)
    AND (max_amount IS NULL OR isnan(max_amount) OR loan_amnt <= max_amount)
GROUP BY filter_id
