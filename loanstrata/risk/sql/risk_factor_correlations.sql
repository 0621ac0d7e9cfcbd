-- uses: silver_clean
WITH complete AS MATERIALIZED (
    SELECT row_number() OVER () AS loan, *
    FROM (
        SELECT loan_amnt, int_rate, annual_inc, dti, fico_mid, revol_bal, revol_util, credit_history_months, is_default
        FROM silver_clean
    )
    WHERE COLUMNS(*) IS NOT NULL
),
ranks AS (
    SELECT loan, factor, (rank() OVER in_order + count(*) OVER in_order) / 2 AS mean_rank
    FROM complete UNPIVOT (value FOR factor IN (COLUMNS(* EXCLUDE (loan))))
    WINDOW in_order AS (PARTITION BY factor ORDER BY value)
),
correlations AS (
    SELECT a.factor AS factor_a, b.factor AS factor_b, corr(a.mean_rank, b.mean_rank) AS correlation
    FROM ranks AS a JOIN ranks AS b USING (loan)
    GROUP BY ALL
),
factors AS (
    FROM unnest([
        'loan_amnt', 'int_rate', 'annual_inc', 'dti', 'fico_mid', 'revol_bal', 'revol_util',
        'credit_history_months', 'is_default'
    ]) WITH ORDINALITY AS listed (name, position)
)
SELECT factor_a, factor_b, (SELECT count(*) FROM complete) AS row_count, nullif(correlation, 'nan') AS rank_correlation
FROM (SELECT a.name AS factor_a, b.name AS factor_b FROM factors AS a JOIN factors AS b ON a.position < b.position)
LEFT JOIN correlations USING (factor_a, factor_b)
