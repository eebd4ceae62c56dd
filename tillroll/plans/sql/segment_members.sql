-- The segmented customers with their point, the final centres and their distances to them.
WITH points AS (SELECT * FROM {{powered_customers}} WHERE transform_name = 'yeo_johnson')
SELECT * FROM {{two_means}}
