SELECT
    arrival_seq,
    sender_id,
    count(amount) OVER history AS history_amounts,
    avg(amount) OVER history AS history_mean,
    CASE WHEN min(amount) OVER history = max(amount) OVER history THEN 0
        ELSE stddev_pop(amount) OVER history
    END AS history_sd,
    (amount - history_mean) / if(history_sd = 0, 1, history_sd) AS amount_z
FROM typed_payments
WHERE sender_id IS NOT NULL
WINDOW history AS (
    PARTITION BY sender_id ORDER BY batch_id, arrival_seq
    ROWS BETWEEN 1000 PRECEDING AND 1 PRECEDING
)
