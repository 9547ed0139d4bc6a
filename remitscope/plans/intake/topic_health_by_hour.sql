WITH sent AS (
    SELECT *, date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS hour_start
    FROM typed_messages
), hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM sent
)
SELECT
    hour_start,
    count(msg_offset) AS messages,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(*) FILTER (defect = 'empty') AS empty_messages,
    count(*) FILTER (defect = 'malformed') AS malformed_messages,
    count(*) FILTER (defect = 'wrong_type') AS wrong_type_messages,
    count(event_time) AS timed_messages,
    avg((epoch_us(sent_at) - epoch_us(event_time)) / 1e6) AS mean_delay_seconds,
    max((epoch_us(sent_at) - epoch_us(event_time)) / 1e6) AS max_delay_seconds
FROM hours LEFT JOIN sent USING (hour_start)
GROUP BY hour_start
