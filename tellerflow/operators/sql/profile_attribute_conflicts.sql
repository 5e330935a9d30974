-- Clients with more than one version of any attribute (blank is a version, NULL is not).
WITH v AS (
    SELECT trim(client_number, ' ') AS client_number,
           count(DISTINCT upper(trim(first_name, ' '))) AS first_name_versions,
           count(DISTINCT upper(trim(last_name, ' '))) AS last_name_versions,
           count(DISTINCT lower(trim(email, ' '))) AS email_versions,
           count(DISTINCT trim(mobile_number, ' ')) AS mobile_number_versions,
           count(DISTINCT trim(date_of_birth, ' ')) AS date_of_birth_versions,
           count(DISTINCT upper(trim(gender, ' '))) AS gender_versions,
           count(DISTINCT upper(trim(province, ' '))) AS province_versions,
           count(DISTINCT upper(trim(city, ' '))) AS city_versions,
           count(DISTINCT trim(signup_date, ' ')) AS signup_date_versions
    FROM activity_extract
    WHERE NULLIF(trim(client_number, ' '), '') IS NOT NULL
    GROUP BY 1
)
SELECT * FROM v
WHERE greatest(first_name_versions, last_name_versions, email_versions, mobile_number_versions,
               date_of_birth_versions, gender_versions, province_versions, city_versions, signup_date_versions) > 1
