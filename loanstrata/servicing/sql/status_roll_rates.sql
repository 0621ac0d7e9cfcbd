-- uses: sent_messages
WITH monthly AS (
    SELECT loan, date_trunc('month', reported_utc) AS month_start, status
    FROM sent_messages
    WHERE loan IS NOT NULL AND status <> ''
    QUALIFY row_number() OVER (PARTITION BY loan, month_start ORDER BY reported_at DESC, update_id DESC) = 1
)
SELECT
    earlier.status AS from_status,
    later.status AS to_status,
    count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.status) AS share
FROM monthly AS earlier
JOIN monthly AS later ON later.loan = earlier.loan AND later.month_start = earlier.month_start + INTERVAL 1 MONTH
GROUP BY earlier.status, later.status
