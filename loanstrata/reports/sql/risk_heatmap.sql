-- uses: settled_loans
SELECT
    sub_grade,
    count(*) FILTER (risk_band LIKE 'Poor%') AS poor_rows,
    count(*) FILTER (risk_band LIKE 'Fair%') AS fair_rows,
    count(*) FILTER (risk_band LIKE 'Good%') AS good_rows,
    count(*) FILTER (risk_band LIKE 'Excellent%') AS excellent_rows,
    count(*) FILTER (risk_band IS NULL) AS unbanded_rows,
    100 * avg(is_default) FILTER (risk_band LIKE 'Poor%') AS poor_pct,
    100 * avg(is_default) FILTER (risk_band LIKE 'Fair%') AS fair_pct,
    100 * avg(is_default) FILTER (risk_band LIKE 'Good%') AS good_pct,
    100 * avg(is_default) FILTER (risk_band LIKE 'Excellent%') AS excellent_pct,
    100 * avg(is_default) FILTER (risk_band IS NULL) AS unbanded_pct
FROM settled_loans
WHERE sub_grade IS NOT NULL
GROUP BY sub_grade
