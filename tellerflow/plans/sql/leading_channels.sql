-- Leading channel by transaction count, by signed value, and per interaction type; ties to the first name, NULL first.
WITH candidates AS (
    SELECT 'transaction_count' AS measure, CAST(NULL AS VARCHAR) AS group_name, channel,
           CAST(count(*) AS DECIMAL(38, 2)) AS value
    FROM fact_transaction GROUP BY channel
    UNION ALL
    SELECT 'transaction_value', CAST(NULL AS VARCHAR), channel, CAST(sum(amount) AS DECIMAL(38, 2))
    FROM fact_transaction GROUP BY channel
    UNION ALL
    SELECT 'interaction_count', interaction_type, channel, CAST(count(*) AS DECIMAL(38, 2))
    FROM fact_interaction GROUP BY interaction_type, channel
)
SELECT measure, group_name, channel, value
FROM (
    SELECT *, row_number() OVER (PARTITION BY measure, group_name
                                 ORDER BY value DESC NULLS LAST, channel ASC NULLS FIRST) AS pick
    FROM candidates
)
WHERE pick = 1
