-- Distinct client numbers exactly as stored.
SELECT count(DISTINCT client_number) AS distinct_clients FROM activity_extract
