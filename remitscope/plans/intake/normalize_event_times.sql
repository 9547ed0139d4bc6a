SELECT
    arrival_seq,
    event_time,
    event_date,
    replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS iso_text
FROM typed_payments
