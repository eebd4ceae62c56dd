SELECT customer_id, centre AS cluster_id, distance, centre = label AS is_assigned
FROM (SELECT customer_id, cluster_id AS label, unnest([0, 1]) AS centre, unnest(distances) AS distance
      FROM {{segment_members}})
