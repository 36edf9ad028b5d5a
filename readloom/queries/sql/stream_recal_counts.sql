SELECT read_group, quality, sum(observations)::BIGINT AS observations, sum(mismatches)::BIGINT AS mismatches,
    -10 * log10((sum(mismatches) + 1) / (sum(observations) + 2)) AS empirical_quality
FROM recal_observations
GROUP BY read_group, quality
