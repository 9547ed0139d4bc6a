SELECT
    arrival_seq,
    batch_id,
    amount_filled,
    pair_code,
    CASE WHEN min(amount_filled) OVER context = max(amount_filled) OVER context THEN 0
        ELSE (amount_filled - avg(amount_filled) OVER context)
            / stddev_pop(amount_filled) OVER context
    END AS amount_z,
    CASE WHEN min(pair_code) OVER context = max(pair_code) OVER context THEN 0
        ELSE (pair_code - avg(pair_code) OVER context) / stddev_pop(pair_code) OVER context
    END AS pair_z
FROM context_members
WINDOW context AS (PARTITION BY context_id)
QUALIFY batch_id = context_id
