-- Rows whose valid event date is before the same row's valid signup date.
WITH d AS (
    SELECT CASE WHEN regexp_full_match(trim(signup_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(signup_date, ' ') AS DATE) END AS signup,
           CASE WHEN regexp_full_match(trim(event_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(event_date, ' ') AS DATE) END AS event
    FROM activity_extract
)
SELECT count(*) FILTER (WHERE event < signup) AS events_before_signup FROM d
