WITH sums AS (
    SELECT read_group, quality, read_cycle, context,
        sum(observations)::BIGINT AS bases,
        sum(mismatches)::BIGINT AS errors,
        -10 * log10((errors + 1) / (bases + 2)) AS empirical,
        -10 * log10(sum(observations * pow(10, -stated / 10)) / bases) AS promised
    FROM (SELECT *, quality AS stated FROM recal_observations)
    GROUP BY read_group, GROUPING SETS ((), (quality), (quality, read_cycle), (quality, context))
),
by_group AS (SELECT *, if(bases < 100, 0, empirical - promised) AS shift FROM sums WHERE quality IS NULL),
by_quality AS (
    SELECT sums.*, sums.quality + above.shift AS expected, if(sums.bases < 100, 0, sums.empirical - expected) AS shift
    FROM sums
    JOIN by_group AS above ON above.read_group IS NOT DISTINCT FROM sums.read_group
    WHERE sums.quality IS NOT NULL AND sums.read_cycle IS NULL AND sums.context IS NULL
),
finest AS (
    SELECT sums.*, if(sums.bases < 100, 0, sums.empirical - above.expected - above.shift) AS shift
    FROM sums
    JOIN by_quality AS above ON above.read_group IS NOT DISTINCT FROM sums.read_group AND above.quality = sums.quality
    WHERE sums.read_cycle IS NOT NULL OR sums.context IS NOT NULL
)
SELECT shift_level, read_group, quality, read_cycle, context, bases AS observations, errors AS mismatches,
    empirical AS empirical_quality, shift
FROM (
    SELECT *, 'group' AS shift_level FROM by_group
    UNION ALL BY NAME SELECT *, 'quality' AS shift_level FROM by_quality
    UNION ALL BY NAME SELECT *, if(context IS NULL, 'cycle', 'context') AS shift_level FROM finest
)
