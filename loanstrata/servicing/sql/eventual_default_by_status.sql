-- The limit is the chain after 2^40 moves, found by repeated squaring.
-- uses: sent_messages, status_roll_rates
WITH RECURSIVE statuses AS MATERIALIZED (
    SELECT DISTINCT status, is_default
    FROM sent_messages
    WHERE status IN (SELECT unnest([from_status, to_status]) FROM status_roll_rates)
),
chain AS MATERIALIZED (
    SELECT status AS source, coalesce(to_status, status) AS destination, coalesce(share, 1) AS share
    FROM statuses LEFT JOIN status_roll_rates ON from_status = status AND is_default IS NULL
),
soon (status, step, chance) AS (
    SELECT status, 0, if(is_default = 1, 1, 0)::DOUBLE FROM statuses
    UNION ALL
    SELECT source, step + 1, sum(share * chance)
    FROM chain JOIN soon ON destination = status
    WHERE step < 12
    GROUP BY source, step
),
squared (source, destination, share, step) AS (
    SELECT *, 0 FROM chain
    UNION ALL
    SELECT
        a.source, b.destination,
        sum(a.share * b.share) / sum(sum(a.share * b.share)) OVER (PARTITION BY a.source), a.step + 1
    FROM squared AS a JOIN squared AS b ON a.destination = b.source
    WHERE a.step < 40
    GROUP BY a.source, b.destination, a.step
),
ever AS (
    SELECT source AS status, sum(if(is_default = 1, share, 0)) AS chance
    FROM squared JOIN statuses ON destination = status
    WHERE step = 40
    GROUP BY source
)
SELECT status AS loan_status, soon.chance AS default_within_12, ever.chance AS default_ever
FROM soon JOIN ever USING (status)
WHERE step = 12
