WITH small AS (
    SELECT *, round_even(amount * 100, 0)::BIGINT AS cents
    FROM last_deliveries
    WHERE sender_id != receiver_id AND amount > 0 AND amount < 500000
), sums AS (
    SELECT own.arrival_seq AS last_seq, sender_id, receiver_id, own.event_time AS last_time,
        count(*) AS part_count, sum(part.cents)::BIGINT AS all_cents
    FROM small AS own JOIN small AS part USING (sender_id, receiver_id)
    WHERE part.event_time > own.event_time - INTERVAL 7 DAY AND part.event_time <= own.event_time
    GROUP BY ALL
    HAVING all_cents >= 50000000
)
SELECT
    arrival_seq,
    sender_id,
    receiver_id,
    event_time,
    amount,
    max([all_cents, part_count])[2] AS parts,
    max(all_cents) / 100 AS split_volume
FROM small JOIN sums USING (sender_id, receiver_id)
WHERE event_time > last_time - INTERVAL 7 DAY AND event_time <= last_time
GROUP BY ALL
