-- Client rows with a missing attribute, unknown gender, or a repeated client number.
WITH repeated AS (
    SELECT client_number FROM dim_client GROUP BY client_number HAVING count(*) > 1
)
SELECT count(*) AS customers_with_data_quality_problems
FROM dim_client
WHERE email IS NULL OR mobile_number IS NULL OR first_name IS NULL OR last_name IS NULL
   OR date_of_birth IS NULL OR gender IS NULL OR province IS NULL OR city IS NULL
   OR gender = 'U'
   OR client_number IN (SELECT client_number FROM repeated)
