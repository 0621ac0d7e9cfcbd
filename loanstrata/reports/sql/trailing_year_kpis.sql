-- uses: settled_loans
WITH monthly AS (
    SELECT addr_state, issue_d, count(id) AS loans, sum(funded_amnt) AS amount, sum(is_default) AS defaults
    FROM settled_loans
    WHERE addr_state IS NOT NULL
    GROUP BY ALL
),
seen AS (
    SELECT *, date_diff('month', issue_d, month_start) AS ago
    FROM (
        SELECT
            *,
            unnest((SELECT generate_series(min(issue_d), max(issue_d), INTERVAL 1 MONTH) FROM monthly))::DATE
                AS month_start
        FROM monthly
    )
)
SELECT
    addr_state,
    month_start,
    sum(if(ago = 0, coalesce(amount, 0), 0)) AS funded,
    sum(if(ago = 12, coalesce(amount, 0), 0)) AS funded_year_before,
    sum(if(ago >= 0 AND year(issue_d) = year(month_start), coalesce(amount, 0), 0)) AS funded_ytd,
    sum(if(ago BETWEEN 0 AND 11, coalesce(amount, 0), 0)) AS funded_12m,
    sum(if(ago BETWEEN 0 AND 11, loans, 0))::BIGINT AS loans_12m,
    round_even(sum(defaults) FILTER (ago BETWEEN 0 AND 11) / nullif(loans_12m, 0) * 100 * 100, 0) / 100
        AS default_rate_12m
FROM seen
GROUP BY addr_state, month_start
