-- The trimmed values under standardised Box-Cox and the three elementary transforms, without nulls.
SELECT transform_name, feature, z AS x FROM {{powered_values}} WHERE transform_name = 'box_cox'
UNION ALL
SELECT replace(column_name, '_value', ''), feature, x
FROM (UNPIVOT {{elementary_transforms}} ON log_value, sqrt_value, cbrt_value INTO NAME column_name VALUE x)
