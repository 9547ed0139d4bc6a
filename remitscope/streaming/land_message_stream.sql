SELECT
    msg_offset,
    make_timestamp(epoch_us(sent_at))::DATE AS sent_date,
    CASE
        WHEN defect IS NOT NULL THEN defect
        WHEN transaction_id IS NULL OR sender_id IS NULL OR receiver_id IS NULL
            OR currency_pair IS NULL OR amount IS NULL THEN 'missing_field'
        WHEN event_time IS NULL THEN 'bad_time'
        ELSE 'accepted'
    END AS outcome,
    octet_length(payload) AS payload_bytes
FROM typed_messages
