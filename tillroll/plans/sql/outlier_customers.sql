SELECT customer_id, recency, frequency, monetary_value, removed_by AS feature,
       CASE WHEN x IS NULL THEN 'missing' WHEN x < fences[1] THEN 'low' ELSE 'high' END AS side,
       fences[1] AS lower_fence, fences[2] AS upper_fence
FROM (
    SELECT *, list_position(['recency', 'frequency', 'monetary_value'], removed_by) AS pass_no,
           [recency, frequency, monetary_value][pass_no] AS x,
           [recency_fences, frequency_fences, monetary_fences][pass_no] AS fences
    FROM {{trimming_passes}}
    WHERE removed_by IS NOT NULL
)
