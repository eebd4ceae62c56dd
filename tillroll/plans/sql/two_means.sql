-- Reproducible k-means with two centres on a table `points`, which the enclosing statement provides.
WITH RECURSIVE located AS (
    SELECT *, [z_recency, z_frequency, z_monetary] AS point, monetary_value > median(monetary_value) OVER () AS rich
    FROM points
),
lloyd (iteration, a, b, movement) AS (
    SELECT 0, a, if(b[1] IS NULL, a, b), 1::DOUBLE
    FROM (
        SELECT [avg(z_recency) FILTER (NOT rich), avg(z_frequency) FILTER (NOT rich),
                avg(z_monetary) FILTER (NOT rich)] AS a,
               [avg(z_recency) FILTER (rich), avg(z_frequency) FILTER (rich), avg(z_monetary) FILTER (rich)] AS b
        FROM located
    )
    UNION ALL
    SELECT iteration + 1, new_a, new_b, pow(list_distance(a, new_a), 2) + pow(list_distance(b, new_b), 2)
    FROM (
        SELECT iteration, a, b,
               if(bool_and(in_b), a, [avg(z_recency) FILTER (NOT in_b), avg(z_frequency) FILTER (NOT in_b),
                                      avg(z_monetary) FILTER (NOT in_b)]) AS new_a,
               if(bool_or(in_b), [avg(z_recency) FILTER (in_b), avg(z_frequency) FILTER (in_b),
                                  avg(z_monetary) FILTER (in_b)], b) AS new_b
        FROM (SELECT *, list_distance(point, b) < list_distance(point, a) AS in_b
              FROM located JOIN lloyd ON movement > 0.0001 AND iteration < 300)
        GROUP BY iteration, a, b
    )
)
SELECT *, [list_distance(point, centres[1]), list_distance(point, centres[2])] AS distances,
       (distances[2] < distances[1])::INT AS cluster_id
FROM (
    SELECT *, (SELECT if(b[3] < a[3], [b, a], [a, b]) FROM lloyd ORDER BY iteration DESC LIMIT 1) AS centres
    FROM located
)
