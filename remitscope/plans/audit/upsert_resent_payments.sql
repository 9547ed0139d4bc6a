WITH stored AS (
    SELECT
        transaction_id, sender_id, receiver_id, amount, currency_pair, merchant_category,
        tx_timestamp, is_synthetic_fraud, prediction_ml
    FROM typed_audit
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY arrival_seq DESC, prediction_ml NULLS LAST
    ) = 1
),
changes AS (
    SELECT
        transaction_id, sender_id, receiver_id, amount, currency_pair, merchant_category,
        tx_timestamp, is_synthetic_fraud
    FROM typed_messages
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset DESC) = 1
    EXCEPT
    SELECT * EXCLUDE (prediction_ml) FROM stored
)
SELECT *, 'kept' AS last_action FROM stored ANTI JOIN changes USING (transaction_id)
UNION ALL
SELECT *, NULL, if(transaction_id IN (SELECT transaction_id FROM stored), 'updated', 'inserted')
FROM changes
