-- One row per trimmed client number; each attribute the greatest raw value.
SELECT trim(client_number, ' ') AS client_number,
       max(first_name) AS first_name, max(last_name) AS last_name, max(email) AS email,
       max(mobile_number) AS mobile_number, max(date_of_birth) AS date_of_birth, max(gender) AS gender,
       max(province) AS province, max(city) AS city, max(signup_date) AS signup_date
FROM activity_extract
WHERE trim(client_number, ' ') <> ''
GROUP BY 1
