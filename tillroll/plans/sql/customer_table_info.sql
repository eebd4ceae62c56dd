WITH stages AS (
    SELECT 'all' AS stage, count(*) AS row_count, count(COLUMNS(* EXCLUDE reference_date)) FROM {{customer_rfm}}
    UNION ALL
    SELECT 'trimmed', count(*), count(COLUMNS(*)) FROM {{trim_outliers}}
)
SELECT stage, column_name, if(column_name = 'monetary_value', 'double', 'bigint') AS data_type,
       row_count, non_null_count
FROM (UNPIVOT stages ON COLUMNS(* EXCLUDE (stage, row_count)) INTO NAME column_name VALUE non_null_count)
