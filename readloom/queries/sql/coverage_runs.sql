SELECT contig, min(pos) AS run_start, max(pos) + 1 AS run_end, read_depth
FROM (SELECT *, pos - row_number() OVER (PARTITION BY contig, read_depth ORDER BY pos) AS run FROM position_depths)
GROUP BY contig, read_depth, run
