-- Every message with its payment fields, event time and defect.
SELECT
    *,
    instant(tx_timestamp) AS event_time,
    CASE
        WHEN text IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
        WHEN object IS NULL THEN 'malformed'
        WHEN wrong_type THEN 'wrong_type'
    END AS defect
FROM message_objects LEFT JOIN message_fields USING (msg_offset)
