-- uses: loan_durations, life_table
WITH months AS (
    SELECT *, unnest(generate_series(1, 12)) AS ahead
    FROM (SELECT *, row_number() OVER () AS loan FROM loan_durations WHERE is_default IS NULL AND grade IS NOT NULL)
),
chances AS (
    SELECT
        months.*,
        coalesce(defaults / at_risk, 0) * coalesce(product(1 - (defaults + repaid) / at_risk) OVER earlier, 1) AS chance
    FROM months
    LEFT JOIN life_table ON life_table.grade = months.grade AND age_months = duration + ahead
    WINDOW earlier AS (PARTITION BY loan ORDER BY ahead ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    grade,
    make_date(2019, ahead, 1) AS month_start,
    sum(chance) AS expected_defaults,
    coalesce(sum(chance * funded_amnt), 0) AS expected_funded
FROM chances
GROUP BY grade, ahead
