-- Interactions per type and channel.
SELECT interaction_type, channel, count(*) AS interaction_count
FROM fact_interaction
GROUP BY interaction_type, channel
