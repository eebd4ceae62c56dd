SELECT number AS cluster_id, centre[1] AS centre_recency, centre[2] AS centre_frequency,
       centre[3] AS centre_monetary, count(*) FILTER (label = number) AS customer_count,
       coalesce(sum(distance * distance) FILTER (label = number), 0) AS inertia,
       sum(inertia) OVER () AS total_inertia
FROM (SELECT cluster_id AS label, unnest([0, 1]) AS number, unnest(centres) AS centre, unnest(distances) AS distance
      FROM {{segment_members}})
GROUP BY number, centre
