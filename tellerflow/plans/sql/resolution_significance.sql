-- Pooled two-proportion z-test of each channel's resolution rate against all other channels.
WITH c AS (
    SELECT channel, CAST(count(*) AS DOUBLE) AS n1,
           CAST(count(*) FILTER (WHERE resolved_flag = 'Y') AS DOUBLE) AS x1
    FROM fact_interaction GROUP BY channel
), t AS (
    SELECT CAST(count(*) AS DOUBLE) AS n, CAST(count(*) FILTER (WHERE resolved_flag = 'Y') AS DOUBLE) AS x
    FROM fact_interaction
), z AS (
    SELECT c.channel,
           CASE WHEN t.n - c.n1 > 0
                 AND (t.x / t.n) * (1 - t.x / t.n) * (1 / c.n1 + 1 / (t.n - c.n1)) > 0
                THEN (c.x1 / c.n1 - (t.x - c.x1) / (t.n - c.n1))
                     / sqrt((t.x / t.n) * (1 - t.x / t.n) * (1 / c.n1 + 1 / (t.n - c.n1)))
           END AS z_score
    FROM c, t
)
SELECT channel, z_score, CASE WHEN z_score IS NOT NULL THEN abs(z_score) >= 1.96 END AS significant FROM z
