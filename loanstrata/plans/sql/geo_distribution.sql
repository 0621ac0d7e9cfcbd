-- uses: settled_loans
WITH dominant AS (
    SELECT addr_state, purpose AS dominant_purpose
    FROM settled_loans
    WHERE purpose IS NOT NULL
    GROUP BY addr_state, purpose
    QUALIFY row_number() OVER (PARTITION BY addr_state ORDER BY count(*) DESC, purpose) = 1
)
SELECT
    addr_state,
    count(id) AS loan_count,
    coalesce(sum(funded_amnt), 0) AS total_funded,
    avg(int_rate) AS avg_int_rate,
    avg(loan_amnt) AS avg_loan_amnt,
    sum(is_default)::BIGINT AS total_defaults,
    round_even(total_defaults / nullif(loan_count, 0) * 100 * 100, 0) / 100 AS default_rate,
    dominant_purpose
FROM settled_loans LEFT JOIN dominant USING (addr_state)
WHERE addr_state IS NOT NULL
GROUP BY addr_state, dominant_purpose
