-- uses: gold_publish, portfolio_kpis
WITH published AS (
    SELECT mart, sum(loans) AS loans, sum(total_defaults) AS defaults, sum(funded) AS funded
    FROM gold_publish
    GROUP BY mart
),
omitted AS (
    SELECT mart, count(id) AS loans, sum(is_default) AS defaults, sum(funded_amnt) AS funded
    FROM (
        SELECT 'vintage_analysis' AS mart, * FROM settled_loans WHERE grade IS NULL
        UNION ALL SELECT 'grade_performance', * FROM settled_loans WHERE grade IS NULL OR sub_grade IS NULL
        UNION ALL SELECT 'geo_distribution', * FROM settled_loans WHERE addr_state IS NULL
    )
    GROUP BY mart
)
SELECT
    mart,
    coalesce(published.loans, 0)::BIGINT AS mart_loans,
    coalesce(published.defaults, 0)::BIGINT AS mart_defaults,
    coalesce(published.funded, 0) AS mart_funded,
    coalesce(omitted.loans, 0) AS omitted_loans,
    coalesce(omitted.defaults, 0)::BIGINT AS omitted_defaults,
    coalesce(omitted.funded, 0) AS omitted_funded,
    mart_loans + omitted_loans = (SELECT total_loans FROM portfolio_kpis)
        AND mart_defaults + omitted_defaults = (SELECT total_defaults FROM portfolio_kpis) AS balanced
FROM unnest(['credit_summary', 'vintage_analysis', 'grade_performance', 'geo_distribution']) AS marts (mart)
LEFT JOIN published USING (mart)
LEFT JOIN omitted USING (mart)
