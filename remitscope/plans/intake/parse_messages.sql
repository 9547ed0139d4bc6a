SELECT
    msg_offset, transaction_id, sender_id, receiver_id, amount, currency_pair, merchant_category,
    tx_timestamp, is_synthetic_fraud, defect IS NULL AS parse_ok
FROM typed_messages
