-- The eight payment fields of every message that has any member.
SELECT
    msg_offset,
    max(text) FILTER (key = 'transaction_id') AS transaction_id,
    max(text) FILTER (key = 'sender_id') AS sender_id,
    max(text) FILTER (key = 'receiver_id') AS receiver_id,
    max(try_cast(text AS DOUBLE)) FILTER (
        key = 'amount' AND json_type = 'number' AND isfinite(try_cast(text AS DOUBLE))
    ) AS amount,
    max(text) FILTER (key = 'currency_pair') AS currency_pair,
    max(text) FILTER (key = 'merchant_category') AS merchant_category,
    max(text) FILTER (key = 'timestamp') AS tx_timestamp,
    max(text = 'true') FILTER (
        key = 'is_synthetic_fraud' AND json_type = 'boolean'
    ) AS is_synthetic_fraud,
    bool_or(
        key = 'amount' AND json_type NOT IN ('number', 'null')
        OR key = 'is_synthetic_fraud' AND json_type NOT IN ('boolean', 'null')
    ) AS wrong_type
FROM message_members
GROUP BY msg_offset
