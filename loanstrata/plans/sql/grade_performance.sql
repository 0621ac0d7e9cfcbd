-- uses: settled_loans
WITH dominant AS (
    SELECT sub_grade, risk_band AS risk_band_dominant
    FROM settled_loans
    WHERE risk_band IS NOT NULL
    GROUP BY sub_grade, risk_band
    QUALIFY row_number() OVER (PARTITION BY sub_grade ORDER BY count(*) DESC, min(fico_mid)) = 1
)
SELECT
    grade,
    sub_grade,
    count(id) AS loan_count,
    sum(is_default)::BIGINT AS total_defaults,
    avg(int_rate) AS avg_int_rate,
    avg(dti) AS avg_dti,
    avg(fico_mid) AS avg_fico_mid,
    avg(loan_amnt) AS avg_loan_amnt,
    coalesce(sum(funded_amnt), 0) AS total_exposure,
    round_even(total_defaults / nullif(loan_count, 0) * 100 * 100, 0) / 100 AS default_rate,
    risk_band_dominant
FROM settled_loans LEFT JOIN dominant USING (sub_grade)
WHERE grade IS NOT NULL AND sub_grade IS NOT NULL
GROUP BY grade, sub_grade, risk_band_dominant
