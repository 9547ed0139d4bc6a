-- Archived payments with missing amounts as null, and with their event time.
SELECT
    * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount),
    CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS amount_filled,
    instant(tx_timestamp) AS event_time,
    event_time::DATE AS event_date
FROM payments
