-- Size, distinct clients and accounts, and valid event-date span per raw event type.
SELECT event_type,
       count(*) AS total_rows,
       count(DISTINCT client_number) AS distinct_clients,
       count(DISTINCT account_number) AS distinct_accounts,
       min(CASE WHEN regexp_full_match(trim(event_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(event_date, ' ') AS DATE) END) AS first_event_date,
       max(CASE WHEN regexp_full_match(trim(event_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(event_date, ' ') AS DATE) END) AS last_event_date
FROM activity_extract
GROUP BY event_type
