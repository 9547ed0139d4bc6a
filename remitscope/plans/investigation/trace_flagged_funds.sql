WITH RECURSIVE transfers AS (
    SELECT * FROM typed_audit
    WHERE event_time IS NOT NULL AND sender_id IS NOT NULL AND receiver_id IS NOT NULL
),
paths AS (
    SELECT arrival_seq, receiver_id, event_time, 0 AS steps, arrival_seq AS origin
    FROM transfers
    WHERE flagged AND amount >= 500000
    UNION ALL
    SELECT onward.arrival_seq, onward.receiver_id, onward.event_time, steps + 1, min(origin)
    FROM paths
    JOIN transfers AS onward
        ON onward.sender_id = paths.receiver_id
        AND onward.event_time > paths.event_time
        AND onward.event_time <= paths.event_time + INTERVAL 24 HOURS
    WHERE steps < 4
    GROUP BY ALL
)
SELECT arrival_seq, min(steps) AS hops, first(origin ORDER BY steps, origin) AS origin_seq
FROM paths
GROUP BY arrival_seq
