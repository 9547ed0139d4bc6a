SELECT
    arrival_seq,
    count(*) OVER recent AS window_rows,
    avg(amount_filled) OVER recent AS window_mean,
    CASE WHEN min(amount_filled) OVER recent = max(amount_filled) OVER recent THEN 0
        ELSE stddev_pop(amount_filled) OVER recent
    END AS window_sd,
    if(window_sd = 0, 0, (amount_filled - window_mean) / window_sd) AS amount_z
FROM typed_payments
WINDOW recent AS (ORDER BY batch_id, arrival_seq ROWS 999 PRECEDING)
