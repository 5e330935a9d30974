-- Frequency of raw province values.
SELECT province, count(*) AS row_count FROM activity_extract GROUP BY province
