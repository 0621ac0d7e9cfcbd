-- uses: silver_clean
WITH history AS (
    SELECT *, if(is_default = 1, greatest(funded_amnt::DOUBLE - total_pymnt, 0), 0) AS loss
    FROM silver_clean
    WHERE funded_amnt > 0 AND is_default IS NOT NULL AND total_pymnt IS NOT NULL
),
rated AS (
    SELECT
        addr_state,
        funded_amnt,
        coalesce(
            (
                SELECT sum(loss) / sum(history.funded_amnt) FROM history
                WHERE history.sub_grade = loan.sub_grade AND history.term_months = loan.term_months
                HAVING count(*) >= 30
            ),
            (
                SELECT sum(loss) / sum(history.funded_amnt) FROM history
                WHERE history.grade = loan.grade
                HAVING count(*) >= 30
            ),
            (SELECT sum(loss) / sum(history.funded_amnt) FROM history)
        ) AS rate
    FROM silver_clean AS loan
    WHERE funded_amnt > 0 AND is_default IS NULL
)
SELECT addr_state, count(*) AS active_rows, sum(funded_amnt) AS funded, sum(funded_amnt * rate) AS expected_loss
FROM rated
GROUP BY addr_state
