-- Frequency of raw gender values.
SELECT gender, count(*) AS row_count FROM activity_extract GROUP BY gender
