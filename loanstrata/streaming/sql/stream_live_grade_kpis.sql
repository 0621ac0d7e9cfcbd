-- uses: typed_loans on bronze_upsert
SELECT
    grade,
    count(*) FILTER (is_default IS NULL) AS active_rows,
    count(id) FILTER (is_default IS NOT NULL) AS total_loans,
    coalesce(sum(funded_amnt) FILTER (is_default IS NOT NULL), 0) AS total_funded,
    count(*) FILTER (is_default = 1) AS total_defaults,
    round_even(total_defaults / nullif(total_loans, 0) * 100 * 100, 0) / 100 AS default_rate,
    avg(int_rate) FILTER (is_default IS NOT NULL) AS avg_int_rate,
    avg(loan_amnt) FILTER (is_default IS NOT NULL) AS avg_loan_amnt
FROM typed_loans_on_bronze_upsert
WHERE grade IS NOT NULL
GROUP BY grade
