SELECT
    arrival_seq, batch_id, transaction_id, sender_id, receiver_id, amount, currency_pair,
    merchant_category, tx_timestamp, is_synthetic_fraud, prediction_ml, event_date,
    count(*) OVER message AS copies,
    count(DISTINCT prediction_ml) OVER message > 1 AS verdict_conflict
FROM typed_audit
WINDOW message AS (PARTITION BY arrival_seq)
QUALIFY row_number() OVER (PARTITION BY arrival_seq ORDER BY prediction_ml NULLS LAST) = 1
