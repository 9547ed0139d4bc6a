WITH marked AS (
    SELECT *, max(event_time) OVER earlier_batches AS mark
    FROM typed_payments
    WINDOW earlier_batches AS (ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    allowance_seconds,
    (SELECT count(event_time) FROM marked) AS timed_rows,
    count(arrival_seq) AS late_rows,
    count(*) FILTER (is_synthetic_fraud) AS late_fraud_rows,
    coalesce(sum(amount), 0) AS late_volume
FROM (VALUES (0), (60), (600), (3600), (86400)) AS allowances(allowance_seconds)
LEFT JOIN marked ON epoch_us(mark) - epoch_us(event_time) > allowance_seconds * 1000000::BIGINT
GROUP BY allowance_seconds
