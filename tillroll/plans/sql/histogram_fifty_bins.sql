WITH vals AS (SELECT * FROM {{feature_values}} WHERE stage = 'trimmed'),
axes AS (
    SELECT feature, min(x) AS low, max(x) - min(x) AS span, if(span = 0, 1, 50) AS bins FROM vals GROUP BY feature
),
binned AS (
    SELECT feature, x, if(span = 0, 1, least(floor(bins * (x - low) / span + 1e-9) + 1, bins))::INT AS bin_no
    FROM vals JOIN axes USING (feature)
)
SELECT feature, bin_no, low + span * (bin_no - 1) / bins AS bin_low, low + span * bin_no / bins AS bin_high,
       count(x) AS customer_count
FROM (SELECT *, unnest(generate_series(1, bins))::INT AS bin_no FROM axes)
LEFT JOIN binned USING (feature, bin_no)
GROUP BY ALL
