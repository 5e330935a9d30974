-- Keys for client numbers new to the dimension, after the largest key, in client-number order.
WITH new AS (
    SELECT DISTINCT trim(client_number, ' ') AS client_number
    FROM activity_extract
    WHERE trim(client_number, ' ') <> ''
      AND trim(client_number, ' ') NOT IN (SELECT client_number FROM dim_client)
)
SELECT client_number,
       CAST((SELECT COALESCE(max(client_key), 0) FROM dim_client)
            + row_number() OVER (ORDER BY client_number) AS BIGINT) AS client_key
FROM new
