-- The recalibrated quality for each combination of covariates that occurs. Inside lists, nulls join like values.
WITH wanted AS (
    SELECT *, unnest([[NULL, NULL, NULL], [q, NULL, NULL], [q, read_cycle::VARCHAR, NULL], [q, NULL, context]]) AS layer
    FROM (SELECT DISTINCT [read_group] AS lane, quality, quality::VARCHAR AS q, read_cycle, context FROM covariates)
),
known AS (
    SELECT [read_group] AS lane, [quality::VARCHAR, read_cycle::VARCHAR, context] AS layer, shift FROM recal_shifts
)
SELECT lane, quality, read_cycle, context,
    if(quality < 6, quality, least(greatest(floor(quality + coalesce(sum(shift), 0) + 0.5), 1), 50))::INT AS new_quality
FROM wanted
LEFT JOIN known USING (lane, layer)
GROUP BY lane, quality, read_cycle, context
