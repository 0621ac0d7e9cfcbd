-- Bisects for the logarithm of the monthly growth factor.
-- uses: settled_loans
WITH RECURSIVE loans AS (
    SELECT
        issue_year || '-Q' || issue_quarter AS vintage_quarter,
        grade,
        funded_amnt,
        total_pymnt::DOUBLE AS received,
        least(greatest(date_diff('month', issue_d, last_pymnt_d), 1), 480) AS m,
        least(installment::DOUBLE, received / m) AS regular
    FROM settled_loans
    WHERE grade IS NOT NULL AND funded_amnt > 0 AND installment >= 0 AND total_pymnt >= 0
),
flows AS MATERIALIZED (
    SELECT vintage_quarter, grade, age, sum(if(age < m, regular, received - regular * (m - 1))) AS amount
    FROM (SELECT *, unnest(generate_series(1, m)) AS age FROM loans)
    GROUP BY ALL
    HAVING amount > 0
),
brackets (vintage_quarter, grade, funded, step, middle) AS (
    SELECT vintage_quarter, grade, sum(funded_amnt), 0, 0::DOUBLE FROM loans GROUP BY vintage_quarter, grade
    UNION ALL
    SELECT
        vintage_quarter, grade, funded, step + 1,
        middle + if(sum(amount * exp(-middle * age)) > funded, 1, -1) * 2 ^ (4 - step)
    FROM brackets JOIN flows USING (vintage_quarter, grade)
    WHERE step < 60
    GROUP BY vintage_quarter, grade, funded, step, middle
)
SELECT vintage_quarter, grade, count(*) AS row_count, coalesce(exp(12 * middle), 0) AS annual_growth
FROM loans LEFT JOIN (FROM brackets WHERE step = 60) USING (vintage_quarter, grade)
GROUP BY vintage_quarter, grade, middle
