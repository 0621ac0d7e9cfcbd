-- uses: silver_clean
WITH payments AS (
    SELECT
        grade, issue_d, funded_amnt, int_rate::DOUBLE / 1200 AS r, term_months AS n,
        unnest(generate_series(1, term_months))::INTEGER AS k
    FROM silver_clean
    WHERE is_default IS NULL AND grade IS NOT NULL AND funded_amnt > 0
        AND int_rate > 0 AND int_rate <= 100 AND term_months BETWEEN 1 AND 480
),
balances AS (
    SELECT
        grade,
        (issue_d + to_months(k))::DATE AS month_start,
        r,
        funded_amnt * ((1 + r) ^ n - (1 + r) ^ (k - 1)) / ((1 + r) ^ n - 1) AS opening,
        funded_amnt * ((1 + r) ^ n - (1 + r) ^ k) / ((1 + r) ^ n - 1) AS closing
    FROM payments
)
SELECT
    grade,
    month_start,
    count(*) AS payments,
    sum(r * opening) AS interest,
    sum(opening - closing) AS principal,
    sum(closing) AS closing_balance
FROM balances
WHERE month_start >= DATE '2019-01-01'
GROUP BY grade, month_start
