SELECT
    (row_number() OVER (ORDER BY event_time DESC NULLS FIRST, arrival_seq DESC))::INTEGER
        AS alert_no,
    event_time, transaction_id, sender_id, amount, currency_pair, merchant_category
FROM typed_audit
WHERE flagged
QUALIFY alert_no <= 20
