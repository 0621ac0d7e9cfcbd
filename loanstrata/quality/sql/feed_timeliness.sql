-- uses: sent_messages
WITH delays AS (
    SELECT
        date_trunc('month', reported_utc)::DATE AS month_start,
        published_utc,
        copies,
        ceil((epoch_us(published_utc) - epoch_us(reported_utc)) / 3600000000) AS delay
    FROM sent_messages
    JOIN (SELECT update_id, count(*) AS copies FROM loan_updates GROUP BY update_id) USING (update_id)
)
SELECT
    month_start,
    count(*) AS messages,
    sum(copies - 1)::BIGINT AS resent,
    quantile_cont(delay, 0.5) AS p50_hours,
    quantile_cont(delay, 0.95) AS p95_hours,
    quantile_cont(delay, 0.99) AS p99_hours,
    max(delay)::BIGINT AS max_hours,
    100 * count(*) FILTER (published_utc >= month_start + INTERVAL 1 MONTH) / count(*) AS after_month_end_pct
FROM delays
GROUP BY month_start
