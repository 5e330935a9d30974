-- Facts without a date in the calendar (2022 to 2026), per table and month.
WITH typed AS (
    SELECT lower(trim(event_type, ' ')) AS kind,
           NULLIF(trim(client_number, ' '), '') AS client_number,
           CASE WHEN regexp_full_match(trim(event_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(event_date, ' ') AS DATE) END AS d,
           NULLIF(trim(channel, ' '), '') AS channel,
           NULLIF(trim(interaction_type, ' '), '') AS interaction_type,
           CASE WHEN upper(trim(resolved_flag, ' ')) IN ('Y', 'N') THEN upper(trim(resolved_flag, ' ')) END AS flag
    FROM activity_extract
), facts AS (
    SELECT 'fact_transaction' AS table_name, d FROM typed
    WHERE kind = 'transaction' AND client_number IS NOT NULL
    UNION ALL
    SELECT 'fact_interaction', d
    FROM (SELECT DISTINCT client_number, d, channel, interaction_type, flag FROM typed
          WHERE kind = 'crm interaction' AND client_number IS NOT NULL)
)
SELECT table_name, CAST(date_trunc('month', d) AS DATE) AS month,
       count(*) AS rejected_rows, count(DISTINCT d) AS rejected_dates
FROM facts
WHERE d IS NULL OR d NOT BETWEEN DATE '2022-01-01' AND DATE '2026-12-31'
GROUP BY 1, 2
