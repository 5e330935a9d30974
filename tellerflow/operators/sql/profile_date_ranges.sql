-- Earliest and latest valid birth, signup and event dates.
WITH d AS (
    SELECT CASE WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(date_of_birth, ' ') AS DATE) END AS dob,
           CASE WHEN regexp_full_match(trim(signup_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(signup_date, ' ') AS DATE) END AS signup,
           CASE WHEN regexp_full_match(trim(event_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(event_date, ' ') AS DATE) END AS event
    FROM activity_extract
)
SELECT min(dob) AS earliest_date_of_birth, max(dob) AS latest_date_of_birth,
       min(signup) AS earliest_signup_date, max(signup) AS latest_signup_date,
       min(event) AS earliest_event_date, max(event) AS latest_event_date
FROM d
