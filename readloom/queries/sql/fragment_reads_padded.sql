WITH own AS (
    SELECT contig, (end_pos - 1) // 10000 AS fragment_no, aln_id, false AS is_padding FROM passing_reads
),
padding AS (
    SELECT contig, (start_pos - 301) // 10000, aln_id, true
    FROM passing_reads
    WHERE start_pos > 300 AND ((start_pos - 1) % 10000 < 300 OR (end_pos - 1) % 10000 < 300)
)
SELECT * FROM (SELECT * FROM own UNION ALL SELECT * FROM padding)
SEMI JOIN own USING (contig, fragment_no)
SEMI JOIN ref_fragments USING (contig, fragment_no)
