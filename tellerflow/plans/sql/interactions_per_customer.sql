-- Mean interactions per client among clients with at least one of the type.
SELECT interaction_type,
       CAST(CAST((200 * sum(n) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2))
           AS average_interactions_per_customer
FROM (SELECT interaction_type, client_key, count(*) AS n FROM fact_interaction GROUP BY interaction_type, client_key)
GROUP BY interaction_type
