WITH listed AS (
    SELECT
        currency_pair,
        row_number() OVER (
            ORDER BY event_time DESC NULLS FIRST, arrival_seq DESC, prediction_ml NULLS LAST
        ) AS row_no
    FROM typed_audit
)
SELECT 0 AS choice_no, 'TODOS' AS choice, count(*) AS total_rows FROM listed
UNION ALL
SELECT (row_number() OVER (ORDER BY min(row_no)))::INTEGER, currency_pair, count(*)
FROM listed
GROUP BY currency_pair
