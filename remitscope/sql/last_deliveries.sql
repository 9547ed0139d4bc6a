-- Archived payments with every transaction once, as it was last delivered.
SELECT *
FROM typed_payments
QUALIFY transaction_id IS NULL
    OR row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id DESC, arrival_seq DESC) = 1
