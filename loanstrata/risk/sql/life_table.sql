-- The loans of each grade that reach each observed age, and those that end there.
-- uses: loan_durations
SELECT
    grade,
    age_months,
    count(*) AS at_risk,
    count(*) FILTER (duration = age_months AND is_default = 1) AS defaults,
    count(*) FILTER (duration = age_months AND is_default = 0) AS repaid
FROM (SELECT DISTINCT grade, duration AS age_months FROM loan_durations)
JOIN loan_durations USING (grade)
WHERE duration >= age_months
GROUP BY grade, age_months
