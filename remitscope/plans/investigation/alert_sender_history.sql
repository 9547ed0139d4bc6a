SELECT
    alert.arrival_seq,
    alert.sender_id,
    alert.amount,
    count(earlier.arrival_seq) AS earlier_rows,
    count(*) FILTER (earlier.flagged) AS earlier_alerts,
    avg(earlier.amount) AS earlier_mean_amount,
    max(earlier.amount) AS earlier_max_amount,
    CASE WHEN alert.sender_id IS NOT NULL AND alert.receiver_id IS NOT NULL
        THEN count(*) FILTER (earlier.receiver_id = alert.receiver_id) = 0
    END AS new_receiver
FROM (SELECT DISTINCT * FROM typed_audit WHERE flagged) AS alert
LEFT JOIN typed_audit AS earlier
    ON earlier.sender_id = alert.sender_id AND earlier.arrival_seq < alert.arrival_seq
GROUP BY alert.arrival_seq, alert.sender_id, alert.receiver_id, alert.amount
