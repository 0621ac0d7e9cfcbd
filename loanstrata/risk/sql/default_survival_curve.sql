-- uses: life_table
SELECT * EXCLUDE (repaid), product(1 - defaults / at_risk) OVER (PARTITION BY grade ORDER BY age_months) AS survival
FROM life_table
WHERE defaults > 0
