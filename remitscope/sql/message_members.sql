-- The top-level members of every message. Of a repeated key the last counts.
SELECT
    msg_offset,
    member.key,
    CASE member.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    member.value ->> '$' AS text
FROM message_objects, json_each(object) AS member
QUALIFY row_number() OVER (PARTITION BY msg_offset, member.key ORDER BY member.id DESC) = 1
