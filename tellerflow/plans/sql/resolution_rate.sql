-- Share of interactions flagged resolved, per channel.
SELECT channel,
       count(*) AS total_interactions,
       count(*) FILTER (WHERE resolved_flag = 'Y') AS resolved_interactions,
       CAST(CAST((20000 * count(*) FILTER (WHERE resolved_flag = 'Y') + count(*)) // (2 * count(*)) AS DECIMAL(18, 0))
            * 0.01 AS DECIMAL(5, 2)) AS resolution_rate_percentage
FROM fact_interaction
GROUP BY channel
