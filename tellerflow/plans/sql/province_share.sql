-- Clients per province and share of all clients, half up to hundredths of a percent.
SELECT d.province,
       count(*) AS customer_count,
       CAST(CAST((20000 * count(*) + t.n) // (2 * t.n) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS percentage_of_total
FROM dim_client d, (SELECT count(*) AS n FROM dim_client) t
GROUP BY d.province, t.n
