WITH numbered AS (
    SELECT
        msg_offset,
        (row_number() OVER recent - 1) // 400 AS batch_no,
        count(*) OVER recent AS recent_rows,
        min(msg_offset) OVER recent AS oldest_recent
    FROM payment_messages
    WINDOW recent AS (ORDER BY msg_offset ROWS 999 PRECEDING)
)
SELECT
    batch_no,
    count(*) AS batch_rows,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    max(recent_rows) AS context_rows,
    max(oldest_recent) AS context_first_offset
FROM numbered
GROUP BY batch_no
