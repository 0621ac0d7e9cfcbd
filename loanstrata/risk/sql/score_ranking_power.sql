-- The area under the curve comes from the Mann-Whitney rank sum.
-- uses: settled_loans
WITH scores AS (
    SELECT issue_year, is_default, indicator, value, if(indicator IN ('int_rate', 'dti'), value, -value) AS risk
    FROM settled_loans UNPIVOT (value FOR indicator IN (int_rate, dti, fico_mid, annual_inc))
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_risk + count(*) OVER by_risk) / 2 AS mean_rank,
        sum(is_default) OVER by_value / nullif(sum(is_default) OVER whole, 0)
            - sum(1 - is_default) OVER by_value / nullif(sum(1 - is_default) OVER whole, 0) AS gap
    FROM scores
    WINDOW
        whole AS (PARTITION BY issue_year, indicator),
        by_risk AS (PARTITION BY issue_year, indicator ORDER BY risk),
        by_value AS (PARTITION BY issue_year, indicator ORDER BY value)
)
SELECT
    issue_year,
    indicator,
    count(*) FILTER (is_default = 1) AS defaulted_rows,
    count(*) FILTER (is_default = 0) AS paid_rows,
    (avg(mean_rank) FILTER (is_default = 1) - (defaulted_rows + 1) / 2) / nullif(paid_rows, 0) AS auc,
    max(abs(gap)) AS ks
FROM ranked
GROUP BY issue_year, indicator
