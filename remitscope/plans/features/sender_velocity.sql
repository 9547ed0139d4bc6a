SELECT
    arrival_seq,
    sender_id,
    event_time,
    count(*) OVER last_hour AS payments_1h,
    count(*) OVER last_day AS payments_24h,
    coalesce(sum(amount) OVER last_day, 0) AS volume_24h
FROM typed_payments
WHERE sender_id IS NOT NULL AND event_time IS NOT NULL
WINDOW
    last_hour AS (PARTITION BY sender_id ORDER BY epoch_us(event_time) RANGE 3599999999 PRECEDING),
    last_day AS (PARTITION BY sender_id ORDER BY epoch_us(event_time) RANGE 86399999999 PRECEDING)
