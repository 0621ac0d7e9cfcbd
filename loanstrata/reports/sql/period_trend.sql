-- uses: settled_loans
WITH periods AS (
    SELECT
        grain,
        date_trunc(grain, issue_d)::DATE AS period_start,
        count(id) AS total_loans,
        coalesce(sum(funded_amnt), 0) AS total_funded,
        count(*) FILTER (is_default = 1) AS total_defaults,
        round_even(total_defaults / nullif(total_loans, 0) * 100 * 100, 0) / 100 AS default_rate
    FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM settled_loans)
    GROUP BY grain, period_start
)
SELECT
    *,
    total_funded - lag(total_funded) OVER in_time AS funded_change,
    default_rate - lag(default_rate) OVER in_time AS default_rate_change
FROM periods
WINDOW in_time AS (PARTITION BY grain ORDER BY period_start)
