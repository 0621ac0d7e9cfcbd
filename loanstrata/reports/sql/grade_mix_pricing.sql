-- uses: settled_loans
SELECT
    grade,
    count(id) AS total_loans,
    coalesce(sum(funded_amnt), 0) AS total_funded,
    100 * total_loans / nullif(sum(total_loans) OVER (), 0) AS loan_share_pct,
    100 * total_funded / nullif(sum(total_funded) OVER (), 0) AS funded_share_pct,
    round_even(sum(is_default) / nullif(total_loans, 0) * 100 * 100, 0) / 100 AS default_rate,
    min(int_rate)::DOUBLE AS min_int_rate,
    avg(int_rate) AS avg_int_rate,
    max(int_rate)::DOUBLE AS max_int_rate
FROM settled_loans
WHERE grade IS NOT NULL
GROUP BY grade
