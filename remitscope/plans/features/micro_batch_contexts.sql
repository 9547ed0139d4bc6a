SELECT
    context_id AS batch_id,
    count(*) FILTER (context_members.batch_id = context_id) AS batch_rows,
    count(*) AS context_rows,
    arg_min(arrival_seq, place) AS context_first_seq,
    count(DISTINCT context_members.batch_id) AS context_batches,
    min(event_time) AS context_start,
    max(event_time) AS context_end
FROM context_members
GROUP BY context_id
