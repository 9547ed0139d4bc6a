WITH transfers AS (SELECT * FROM last_deliveries WHERE sender_id != receiver_id AND amount > 0)
SELECT
    back.arrival_seq,
    back.sender_id,
    back.receiver_id,
    back.event_time,
    back.amount,
    count(*) AS outbound_payments,
    sum(outbound.amount) AS outbound_volume
FROM transfers AS back
JOIN transfers AS outbound
    ON outbound.sender_id = back.receiver_id AND outbound.receiver_id = back.sender_id
WHERE outbound.event_time < back.event_time
    AND outbound.event_time >= back.event_time - INTERVAL 1 DAY
GROUP BY ALL
