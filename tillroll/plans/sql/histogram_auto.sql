WITH vals AS {{feature_values}},
axes AS (
    SELECT stage, feature, count(*) AS n, min(x) AS low, max(x) - min(x) AS span,
           2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / pow(n, 1 / 3) AS width,
           if(span = 0, 1, ceil(greatest(least(span / width, 2 * sqrt(n)), log2(n) + 1)))::INT AS bins
    FROM vals
    GROUP BY stage, feature
),
binned AS (
    SELECT stage, feature, x, if(span = 0, 1, least(floor(bins * (x - low) / span + 1e-9) + 1, bins))::INT AS bin_no
    FROM vals JOIN axes USING (stage, feature)
)
SELECT stage, feature, bin_no, low + span * (bin_no - 1) / bins AS bin_low,
       low + span * bin_no / bins AS bin_high, count(x) AS customer_count
FROM (SELECT *, unnest(generate_series(1, bins))::INT AS bin_no FROM axes)
LEFT JOIN binned USING (stage, feature, bin_no)
GROUP BY ALL
