SELECT time_bucket(INTERVAL 1 HOUR, aligned_at) AS hour_start, read_group,
    count(*) AS read_count,
    count(*) FILTER (is_passing) AS passing_reads,
    coalesce(sum(length(qual)), 0)::BIGINT AS base_count,
    coalesce(sum(len([c FOR c IN string_split(qual, '') IF unicode(c) >= 63])), 0)::BIGINT AS q30_bases
FROM checked_reads
WHERE flags & (256 + 2048) = 0
GROUP BY ALL
