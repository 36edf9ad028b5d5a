SELECT read_group, reads.library, declared.read_group IS NOT NULL AS is_declared, sample_name, platform_unit,
    count(*) AS read_count,
    sum(length(seq))::BIGINT AS base_count
FROM passing_reads AS reads
LEFT JOIN read_groups AS declared USING (read_group)
GROUP BY ALL
