-- The members of every batch's context, with the pair codes of that context.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY batch_id, arrival_seq) AS place FROM typed_payments
),
batches AS (
    SELECT batch_id AS context_id, min(place) AS first_place, max(place) AS last_place
    FROM numbered
    GROUP BY batch_id
)
SELECT
    context_id,
    numbered.*,
    CASE WHEN currency_pair IS NULL THEN -1
        ELSE dense_rank() OVER (PARTITION BY context_id ORDER BY currency_pair NULLS LAST) - 1
    END::INTEGER AS pair_code
FROM batches JOIN numbered ON place BETWEEN least(first_place, last_place - 999) AND last_place
