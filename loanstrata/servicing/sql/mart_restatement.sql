-- uses: vintage_analysis, vintage_analysis on bronze_upsert
SELECT
    vintage_quarter,
    grade,
    CASE
        WHEN old.cohort_size IS NULL THEN 'added'
        WHEN new.cohort_size IS NULL THEN 'removed'
        WHEN old.cohort_size <> new.cohort_size OR old.total_defaults <> new.total_defaults
            OR abs(old.total_exposure - new.total_exposure) >= 1 THEN 'restated'
    END AS change,
    old.cohort_size AS old_cohort_size,
    new.cohort_size AS new_cohort_size,
    old.total_defaults AS old_total_defaults,
    new.total_defaults AS new_total_defaults,
    old.total_exposure AS old_total_exposure,
    new.total_exposure AS new_total_exposure,
    old.default_rate AS old_default_rate,
    new.default_rate AS new_default_rate
FROM vintage_analysis AS old FULL JOIN vintage_analysis_on_bronze_upsert AS new USING (vintage_quarter, grade)
WHERE change IS NOT NULL
