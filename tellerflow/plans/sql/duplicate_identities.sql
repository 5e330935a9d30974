-- One person under several client numbers: same upper-cased names and birth date.
SELECT upper(first_name) AS first_name, upper(last_name) AS last_name, date_of_birth,
       count(*) AS client_count, min(client_number) AS first_client_number
FROM dim_client
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND date_of_birth IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) >= 2
