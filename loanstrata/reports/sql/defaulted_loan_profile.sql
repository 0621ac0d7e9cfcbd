-- uses: settled_loans
SELECT
    grade,
    count(id) AS loan_count,
    coalesce(sum(funded_amnt), 0) AS total_exposure,
    coalesce(sum(recoveries), 0) AS total_recoveries,
    if(total_exposure > 0, total_recoveries / total_exposure * 100, 0) AS recovery_rate,
    avg(dti) AS avg_dti,
    avg(fico_mid) AS avg_fico_mid
FROM settled_loans
WHERE is_default = 1 AND grade IS NOT NULL
GROUP BY grade
