-- Frequency of each raw event type.
SELECT event_type, count(*) AS row_count FROM activity_extract GROUP BY event_type
