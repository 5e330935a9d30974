-- Staged clients standardised: trimmed, typed and coded.
WITH s AS (
    SELECT trim(client_number, ' ') AS client_number,
           max(first_name) AS first_name, max(last_name) AS last_name, max(email) AS email,
           max(mobile_number) AS mobile_number, max(date_of_birth) AS date_of_birth, max(gender) AS gender,
           max(province) AS province, max(city) AS city, max(signup_date) AS signup_date
    FROM activity_extract
    WHERE trim(client_number, ' ') <> ''
    GROUP BY 1
), c AS (
    SELECT NULLIF(trim(client_number, ' '), '') AS client_number,
           NULLIF(trim(first_name, ' '), '') AS first_name,
           NULLIF(trim(last_name, ' '), '') AS last_name,
           lower(NULLIF(trim(email, ' '), '')) AS email,
           replace(NULLIF(trim(mobile_number, ' '), ''), ' ', '') AS mobile_number,
           CASE WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(date_of_birth, ' ') AS DATE) END AS date_of_birth,
           CASE WHEN upper(NULLIF(trim(gender, ' '), '')) IN ('M', 'F', 'U')
                THEN upper(NULLIF(trim(gender, ' '), '')) ELSE 'U' END AS gender,
           NULLIF(trim(province, ' '), '') AS province,
           NULLIF(trim(city, ' '), '') AS city,
           CASE WHEN regexp_full_match(trim(signup_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(signup_date, ' ') AS DATE) END AS signup
    FROM s
)
SELECT DISTINCT client_number, first_name, last_name, email, mobile_number, date_of_birth, gender, province, city,
       CAST(year(signup) * 10000 + month(signup) * 100 + day(signup) AS INTEGER) AS signup_date_key
FROM c
WHERE client_number IS NOT NULL
