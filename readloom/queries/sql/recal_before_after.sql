WITH twice AS (
    SELECT *, unnest(['before', 'after']) AS stage, unnest([quality, new_quality]) AS stated
    FROM (SELECT *, [read_group] AS lane FROM recal_observations)
    JOIN new_qualities USING (lane, quality, read_cycle, context)
)
SELECT read_group, stage, stated AS quality,
    sum(observations)::BIGINT AS observations,
    sum(mismatches)::BIGINT AS mismatches,
    -10 * log10((sum(mismatches) + 1) / (sum(observations) + 2)) AS empirical_quality
FROM twice
GROUP BY read_group, stage, stated
