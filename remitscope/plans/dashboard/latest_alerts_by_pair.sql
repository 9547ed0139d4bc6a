SELECT
    (row_number() OVER newest_first)::INTEGER AS alert_no,
    event_time, transaction_id, sender_id, amount, currency_pair, merchant_category
FROM typed_audit
WHERE flagged AND currency_pair IS NOT NULL
WINDOW newest_first AS (
    PARTITION BY currency_pair ORDER BY event_time DESC NULLS FIRST, arrival_seq DESC
)
QUALIFY alert_no <= 20
