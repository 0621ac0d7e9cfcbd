-- uses: settled_loans
WITH RECURSIVE loans AS (
    SELECT
        issue_year,
        is_default,
        [grade, term_months::VARCHAR, risk_band] AS traits,
        [
            count(*) OVER (PARTITION BY grade) / count(*) OVER (),
            count(*) OVER (PARTITION BY term_months) / count(*) OVER (),
            count(*) OVER (PARTITION BY risk_band) / count(*) OVER ()
        ] AS targets
    FROM settled_loans
    WHERE regexp_full_match(grade, '[A-G]') AND term_months IN (36, 60) AND risk_band IS NOT NULL
),
raked AS (
    SELECT *, count(*) AS n, 0 AS step, 1::DOUBLE AS weight FROM loans GROUP BY ALL
    UNION ALL
    SELECT * REPLACE (
        step + 1 AS step,
        weight * targets[step % 3 + 1] * sum(n * weight) OVER (PARTITION BY issue_year)
            / sum(n * weight) OVER (PARTITION BY issue_year, traits[step % 3 + 1]) AS weight
    )
    FROM raked
    WHERE step < 60
)
SELECT
    issue_year,
    sum(n)::BIGINT AS row_count,
    100 * sum(n * is_default) / sum(n) AS default_pct,
    100 * sum(n * weight * is_default) / sum(n * weight) AS adjusted_default_pct,
    sum(n * weight) ^ 2 / sum(n * weight ^ 2) AS effective_rows
FROM raked
WHERE step = 60
GROUP BY issue_year
