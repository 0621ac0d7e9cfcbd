-- uses: sent_messages
SELECT
    warned.update_id AS warning_id,
    failed.update_id AS default_id,
    loan AS id,
    date_sub('day', warned.reported_utc, failed.reported_utc)::INTEGER AS days_between
FROM sent_messages AS warned JOIN sent_messages AS failed USING (loan)
WHERE warned.status IN ('In Grace Period', 'Late (16-30 days)') AND failed.is_default = 1
    AND failed.reported_utc > warned.reported_utc AND failed.reported_utc <= warned.reported_utc + INTERVAL 180 DAY
