WITH codes AS (
    SELECT
        context_id, currency_pair, pair_code, count(*) AS pair_rows,
        dense_rank() OVER (ORDER BY context_id) AS context_no
    FROM context_members
    GROUP BY context_id, currency_pair, pair_code
)
SELECT
    codes.context_id AS batch_id, codes.currency_pair, codes.pair_code, codes.pair_rows,
    earlier.pair_code AS previous_code
FROM codes
LEFT JOIN codes AS earlier
    ON earlier.context_no = codes.context_no - 1
    AND earlier.currency_pair IS NOT DISTINCT FROM codes.currency_pair
