-- Present dates that are not exactly yyyy-MM-dd naming a real day.
WITH d AS (
    SELECT NULLIF(trim(date_of_birth, ' '), '') AS dob, NULLIF(trim(signup_date, ' '), '') AS signup,
           NULLIF(trim(event_date, ' '), '') AS event
    FROM activity_extract
)
SELECT count(*) FILTER (WHERE dob IS NOT NULL AND NOT (regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                   AND TRY_CAST(dob AS DATE) IS NOT NULL)) AS invalid_date_of_birth,
       count(*) FILTER (WHERE signup IS NOT NULL AND NOT (regexp_full_match(signup, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                      AND TRY_CAST(signup AS DATE) IS NOT NULL)) AS invalid_signup_date,
       count(*) FILTER (WHERE event IS NOT NULL AND NOT (regexp_full_match(event, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                     AND TRY_CAST(event AS DATE) IS NOT NULL)) AS invalid_event_date
FROM d
