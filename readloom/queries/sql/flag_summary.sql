SELECT read_group,
    count(*) AS records,
    count(*) FILTER (flags & 256 != 0) AS secondary,
    count(*) FILTER (flags & 2048 != 0) AS supplementary,
    count(*) FILTER (is_primary) AS primary_reads,
    count(*) FILTER (is_primary AND flags & 4 = 0) AS mapped,
    count(*) FILTER (is_primary AND flags & 512 != 0) AS qc_failed,
    count(*) FILTER (is_primary AND flags & 1 != 0) AS paired,
    count(*) FILTER (is_primary AND flags & (1 + 2 + 4) = 1 + 2) AS proper,
    count(*) FILTER (is_primary AND flags & (1 + 4 + 8) = 1 + 8) AS mate_unmapped,
    count(*) FILTER (is_primary AND flags & (1 + 4 + 8) = 1 AND contig != mate_contig) AS mate_elsewhere
FROM (SELECT *, flags & (256 + 2048) = 0 AS is_primary FROM aligned_reads)
GROUP BY read_group
