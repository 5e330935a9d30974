-- Every version of a client's details across the deliveries, the dimension being version 1 of its clients.
WITH s AS (
    SELECT batch_number, trim(client_number, ' ') AS client_number,
           max(first_name) AS first_name, max(last_name) AS last_name, max(email) AS email,
           max(mobile_number) AS mobile_number, max(date_of_birth) AS date_of_birth, max(gender) AS gender,
           max(province) AS province, max(city) AS city, max(signup_date) AS signup_date
    FROM extract_increments
    WHERE trim(client_number, ' ') <> ''
    GROUP BY 1, 2
), c AS (
    SELECT batch_number, client_number,
           NULLIF(trim(first_name, ' '), '') AS first_name,
           NULLIF(trim(last_name, ' '), '') AS last_name,
           lower(NULLIF(trim(email, ' '), '')) AS email,
           replace(NULLIF(trim(mobile_number, ' '), ''), ' ', '') AS mobile_number,
           CASE WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(date_of_birth, ' ') AS DATE) END AS date_of_birth,
           CASE WHEN upper(trim(gender, ' ')) IN ('M', 'F', 'U') THEN upper(trim(gender, ' ')) ELSE 'U' END AS gender,
           NULLIF(trim(province, ' '), '') AS province,
           NULLIF(trim(city, ' '), '') AS city,
           CASE WHEN regexp_full_match(trim(signup_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(signup_date, ' ') AS DATE) END AS signup
    FROM s
), states AS (
    SELECT 0 AS batch, client_number, first_name, last_name, email, mobile_number, date_of_birth, gender, province,
           city, signup_date_key
    FROM dim_client
    UNION ALL
    SELECT batch_number, client_number, first_name, last_name, email, mobile_number, date_of_birth, gender, province,
           city, CAST(year(signup) * 10000 + month(signup) * 100 + day(signup) AS INTEGER)
    FROM c
), compared AS (
    SELECT *,
           row_number() OVER w = 1
           OR first_name IS DISTINCT FROM lag(first_name) OVER w
           OR last_name IS DISTINCT FROM lag(last_name) OVER w
           OR email IS DISTINCT FROM lag(email) OVER w
           OR mobile_number IS DISTINCT FROM lag(mobile_number) OVER w
           OR date_of_birth IS DISTINCT FROM lag(date_of_birth) OVER w
           OR gender IS DISTINCT FROM lag(gender) OVER w
           OR province IS DISTINCT FROM lag(province) OVER w
           OR city IS DISTINCT FROM lag(city) OVER w
           OR signup_date_key IS DISTINCT FROM lag(signup_date_key) OVER w AS starts
    FROM states
    WINDOW w AS (PARTITION BY client_number ORDER BY batch)
)
SELECT client_number, CAST(row_number() OVER v AS INTEGER) AS version,
       first_name, last_name, email, mobile_number, date_of_birth, gender, province, city, signup_date_key,
       batch AS valid_from_batch, lead(batch) OVER v AS valid_until_batch
FROM compared
WHERE starts
WINDOW v AS (PARTITION BY client_number ORDER BY batch)
