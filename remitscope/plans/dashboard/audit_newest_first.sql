SELECT
    row_number() OVER (
        ORDER BY event_time DESC NULLS FIRST, arrival_seq DESC, prediction_ml NULLS LAST
    ) AS row_no,
    arrival_seq, event_time, transaction_id, sender_id, receiver_id, amount, currency_pair,
    merchant_category, tx_timestamp, is_synthetic_fraud, prediction_ml
FROM typed_audit
