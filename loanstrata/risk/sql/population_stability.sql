-- uses: silver_clean
WITH counts AS (
    SELECT attribute, issue_year, value, count(*) AS n
    FROM (
        SELECT
            issue_year, grade, term_months::VARCHAR AS term_months, purpose, home_ownership, application_type,
            risk_band, addr_state
        FROM silver_clean
    ) UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (issue_year))))
    GROUP BY ALL
),
paired AS (
    SELECT
        coalesce(this.attribute, earlier.attribute) AS attribute,
        coalesce(this.issue_year, earlier.issue_year + 1)::SMALLINT AS issue_year,
        coalesce(this.n, 0) + 0.5 AS now,
        coalesce(earlier.n, 0) + 0.5 AS formerly
    FROM counts AS this
    FULL JOIN counts AS earlier
        ON this.attribute = earlier.attribute
        AND this.issue_year = earlier.issue_year + 1
        AND this.value IS NOT DISTINCT FROM earlier.value
),
shares AS (
    SELECT attribute, issue_year, now / sum(now) OVER whole AS a, formerly / sum(formerly) OVER whole AS e
    FROM paired
    WINDOW whole AS (PARTITION BY attribute, issue_year)
)
SELECT attribute, issue_year, count(*) AS value_count, sum((a - e) * ln(a / e)) AS stability_index
FROM shares
WHERE issue_year IN (SELECT issue_year FROM counts) AND issue_year - 1 IN (SELECT issue_year FROM counts)
GROUP BY attribute, issue_year
