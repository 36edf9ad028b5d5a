SELECT aln_id, contig, start_pos // 100 * 100 AS window_start, count(*) OVER own AS window_reads
FROM passing_reads
WINDOW own AS (PARTITION BY contig, start_pos // 100)
QUALIFY row_number() OVER (own ORDER BY md5(aln_id::VARCHAR)) <= 40
