-- The time that the enclosing row's event_time names, or null.
SELECT CASE
    WHEN regexp_full_match(
        event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?'
    ) AND NOT starts_with(event_time, '0000')
    THEN try_cast(left(event_time, 26) AS TIMESTAMP)
END
