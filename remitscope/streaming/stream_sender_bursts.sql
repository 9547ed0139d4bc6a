WITH paused AS (
    SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER in_time) >= 300000000 AS opens
    FROM typed_messages
    WHERE sender_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY sender_id ORDER BY event_time)
),
sessions AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sender_id ORDER BY event_time) AS session
    FROM paused
)
SELECT
    sender_id,
    min(event_time) AS first_time,
    max(event_time) AS last_time,
    count(*) AS messages,
    count(DISTINCT receiver_id) AS receivers,
    coalesce(sum(amount), 0) AS volume
FROM sessions
GROUP BY sender_id, session
HAVING messages >= 5
