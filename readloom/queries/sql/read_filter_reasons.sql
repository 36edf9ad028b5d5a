WITH counts AS (
    SELECT read_group,
        CASE
            WHEN flags & 4 != 0 THEN 'unmapped'
            WHEN flags & 256 != 0 THEN 'secondary'
            WHEN flags & 2048 != 0 THEN 'supplementary'
            WHEN flags & 512 != 0 THEN 'qc_fail'
            WHEN flags & 1024 != 0 THEN 'duplicate'
            WHEN NOT is_sound THEN 'malformed'
            WHEN NOT is_passing THEN 'low_mapq'
            ELSE 'pass'
        END AS outcome,
        count(*) AS read_count
    FROM checked_reads
    GROUP BY ALL
)
SELECT *, read_count / sum(read_count) OVER (PARTITION BY read_group) AS share FROM counts
