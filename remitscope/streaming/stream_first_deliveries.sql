SELECT
    transaction_id,
    msg_offset AS first_offset,
    max(msg_offset) OVER same_id AS last_offset,
    count(*) OVER same_id AS deliveries,
    sender_id,
    amount,
    currency_pair,
    event_time,
    count(DISTINCT amount) OVER same_id > 1 AS amount_changed
FROM typed_messages
WHERE transaction_id IS NOT NULL
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY msg_offset = min(msg_offset) OVER same_id
