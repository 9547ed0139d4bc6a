SELECT
    (row_number() OVER (ORDER BY event_time DESC NULLS FIRST, arrival_seq DESC))::INTEGER
        AS alert_no,
    arrival_seq, event_time, transaction_id, sender_id, amount, currency_pair, merchant_category
FROM (SELECT DISTINCT * FROM typed_audit WHERE flagged)
QUALIFY alert_no <= 20
