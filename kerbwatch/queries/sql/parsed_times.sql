-- Every distinct text in a time column that is a real time, with that time in UTC.
WITH texts AS (
    SELECT created_datetime AS text FROM violations
    UNION SELECT closed_date FROM violations
    UNION SELECT created_datetime FROM violation_updates
    UNION SELECT closed_date FROM violation_updates
), pieces AS (
    SELECT text, regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d)[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:(\.\d{1,6})\d*)?'
            || '(?:Z|([+-])(\d\d)(?::(\d\d))?)?$',
        ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']) AS p
    FROM texts
)
SELECT text,
    try_cast(p.day || ' ' || p.clock || p.fraction AS TIMESTAMP) - to_minutes(
        if(p.sign = '-', -1, 1)
        * (coalesce(try_cast(p.hours AS INT), 0) * 60 + coalesce(try_cast(p.minutes AS INT), 0))
    ) AS utc
FROM pieces
WHERE p.day >= '0001'
