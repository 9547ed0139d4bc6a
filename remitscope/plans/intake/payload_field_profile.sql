SELECT
    key AS field_name,
    json_type,
    count(*) AS messages,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    key IN (
        'transaction_id', 'sender_id', 'receiver_id', 'amount', 'currency_pair',
        'merchant_category', 'timestamp', 'is_synthetic_fraud'
    ) AS declared
FROM message_members
GROUP BY key, json_type
