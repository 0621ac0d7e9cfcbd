-- uses: settled_loans
SELECT
    addr_state,
    count(*) AS row_count,
    sum(is_default)::BIGINT AS defaults,
    sum(p) AS expected_defaults,
    defaults / nullif(expected_defaults, 0) AS default_ratio,
    sqrt(sum(p * (1 - p))) AS standard_error
FROM (
    SELECT *, avg(is_default) OVER (PARTITION BY issue_year, sub_grade) AS p
    FROM settled_loans
    WHERE addr_state IS NOT NULL
)
GROUP BY addr_state
