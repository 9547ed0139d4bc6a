WITH missed AS (
    SELECT *
    FROM typed_audit ANTI JOIN (FROM typed_audit WHERE flagged) USING (transaction_id)
    WHERE cell = 'fn' AND amount IS NOT NULL AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq DESC) = 1
)
SELECT
    currency_pair,
    (row_number() OVER (PARTITION BY currency_pair ORDER BY amount DESC, arrival_seq DESC))::INTEGER
        AS miss_no,
    transaction_id,
    sender_id,
    amount,
    sum(amount) OVER (PARTITION BY currency_pair) AS pair_missed_volume
FROM missed
QUALIFY miss_no <= 20
