WITH cells AS (
    SELECT is_before, unnest(['recency', 'frequency', 'monetary_value']) AS feature,
           unnest([recency, frequency, monetary_value]) AS x
    FROM (SELECT *, true AS is_before FROM {{customer_totals}} UNION ALL SELECT *, false FROM {{refreshed_totals}})
),
deciles AS (
    SELECT feature, [sorted[(j * len(sorted) + 9) // 10] FOR j IN range(1, 10)] AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM cells WHERE is_before AND x IS NOT NULL GROUP BY feature)
),
bins AS (
    SELECT feature, if(x IS NULL, 0, 1 + coalesce(len([e FOR e IN edges IF e < x]), 0))::INT AS bin_no,
           count(*) FILTER (is_before) AS count_before, count(*) FILTER (NOT is_before) AS count_after
    FROM cells LEFT JOIN deciles USING (feature)
    GROUP BY feature, bin_no
)
SELECT * EXCLUDE (a, b), sum((a - b) * ln(a / b)) OVER (PARTITION BY feature) AS stability_index
FROM (
    SELECT *, (count_before + 0.5) / sum(count_before + 0.5) OVER (PARTITION BY feature) AS b,
           (count_after + 0.5) / sum(count_after + 0.5) OVER (PARTITION BY feature) AS a
    FROM bins
)
