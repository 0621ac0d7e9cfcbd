-- uses: silver_clean
WITH observed AS (
    SELECT
        term_months,
        is_default,
        CASE
            WHEN is_default IS NULL THEN greatest(date_diff('month', issue_d, DATE '2018-12-01'), 0)
            WHEN last_pymnt_d >= issue_d THEN date_diff('month', issue_d, last_pymnt_d) + is_default
        END AS duration
    FROM silver_clean
)
SELECT
    term_months,
    age_months::INTEGER AS age_months,
    count(*) AS at_risk,
    count(*) FILTER (duration = age_months AND is_default = 0) AS prepaid,
    100 * prepaid / at_risk AS monthly_pct,
    100 * (1 - (1 - prepaid / at_risk) ^ 12) AS yearly_pct
FROM (SELECT *, unnest(range(term_months)) AS age_months FROM observed)
WHERE duration >= age_months
GROUP BY term_months, age_months
