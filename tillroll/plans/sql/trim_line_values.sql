-- Seven decimals hold the quartiles and fences of four-decimal values without rounding.
WITH lines AS {{valued_lines}},
quartiles AS (
    SELECT quantile_cont(total_value::DECIMAL(36, 7), 0.25) AS q1,
           quantile_cont(total_value::DECIMAL(36, 7), 0.75) AS q3
    FROM lines
)
SELECT * FROM lines
WHERE total_value BETWEEN (SELECT q1 - 1.5 * (q3 - q1) FROM quartiles)
                      AND (SELECT q3 + 1.5 * (q3 - q1) FROM quartiles)
