-- Every message with its text, and with that text again if it is a JSON object.
-- DuckDB decodes invalid bytes as '?', so real question marks become JSON escapes beforehand.
SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object
FROM (
    SELECT
        *,
        replace(payload::VARCHAR, '?', '\x5Cu003f')::BLOB AS escaped,
        replace(decode(escaped, 'replace'), '?', chr(65533)) AS text
    FROM payment_messages
)
