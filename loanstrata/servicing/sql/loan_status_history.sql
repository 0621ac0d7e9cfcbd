-- uses: sent_messages
WITH reports AS (
    FROM sent_messages
    WHERE loan IS NOT NULL AND status <> ''
    QUALIFY row_number() OVER (PARTITION BY loan, reported_at ORDER BY update_id DESC) = 1
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY loan ORDER BY reported_at)
            - row_number() OVER (PARTITION BY loan, status ORDER BY reported_at) AS island
    FROM reports
)
SELECT
    loan AS id,
    (row_number() OVER in_time)::INTEGER AS spell_no,
    status AS loan_status,
    min(reported_utc) AS valid_from,
    lead(min(reported_utc)) OVER in_time AS valid_to,
    count(*) AS reports
FROM islands
GROUP BY loan, status, island
WINDOW in_time AS (PARTITION BY loan ORDER BY min(reported_utc))
