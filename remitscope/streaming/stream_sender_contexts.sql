WITH buffers AS (
    SELECT *, coalesce(amount, 0) AS filled, count(*) OVER (PARTITION BY sender_id) AS seen_rows
    FROM typed_messages
    WHERE sender_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sender_id ORDER BY msg_offset DESC) <= 1000
)
SELECT
    sender_id,
    seen_rows,
    count(*) AS context_rows,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    avg(filled) AS mean_amount,
    if(min(filled) = max(filled), 0, stddev_pop(filled)) AS sd_amount,
    count(DISTINCT currency_pair) AS distinct_pairs
FROM buffers
GROUP BY sender_id, seen_rows
