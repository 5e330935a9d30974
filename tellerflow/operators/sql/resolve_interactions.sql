-- Distinct cleaned CRM rows of known clients, with a Y/N flag.
WITH t AS (
    SELECT DISTINCT
           NULLIF(trim(client_number, ' '), '') AS client_number,
           CASE WHEN regexp_full_match(trim(event_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(year(TRY_CAST(trim(event_date, ' ') AS DATE)) * 10000
                          + month(TRY_CAST(trim(event_date, ' ') AS DATE)) * 100
                          + day(TRY_CAST(trim(event_date, ' ') AS DATE)) AS INTEGER) END AS date_key,
           NULLIF(trim(channel, ' '), '') AS channel,
           NULLIF(trim(interaction_type, ' '), '') AS interaction_type,
           CASE WHEN upper(NULLIF(trim(resolved_flag, ' '), '')) IN ('Y', 'N')
                THEN upper(NULLIF(trim(resolved_flag, ' '), '')) END AS resolved_flag
    FROM activity_extract
    WHERE lower(trim(event_type, ' ')) = 'crm interaction'
)
SELECT c.client_key, t.date_key, t.channel, t.interaction_type, t.resolved_flag
FROM t JOIN dim_client c ON t.client_number = c.client_number
