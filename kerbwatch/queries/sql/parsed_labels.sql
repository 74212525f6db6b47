-- Every distinct violation_type that is a well-formed list or lone item, with its labels.
WITH texts AS (
    SELECT DISTINCT violation_type,
        trim(violation_type, E' \t\r\n') AS body,
        $$(?:"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|-?(?:0|[1-9]\d*))$$ AS item
    FROM violations
)
SELECT violation_type, [
    CASE left(written, 1)
        WHEN '"' THEN written::JSON ->> '$'
        WHEN ''''
            THEN ('"' || regexp_replace(written[2:-2], '\\?"', '\\"', 'g') || '"')::JSON ->> '$'
        ELSE written
    END
    FOR written IN regexp_extract_all(body, item)
] AS labels
FROM texts
WHERE regexp_full_match(body, item || '|\[\s*' || item || '(?:\s*,\s*' || item || ')*\s*\]')
