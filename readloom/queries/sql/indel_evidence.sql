-- The indel steps left for as long as its anchor equals its last base.
WITH RECURSIVE walk AS (
    SELECT aln_id, op_no, op, contig, ref_start - 1 AS raw_pos, ref_start - 1 AS pos,
        if(op = 'D', contig_seq[ref_start + 1 : ref_end], upper(substr(seq, read_offset + 1, op_length))) AS bases
    FROM cigar_operations
    JOIN passing_reads USING (aln_id)
    JOIN contigs USING (contig)
    WHERE op IN ('I', 'D') AND op_length <= 500 AND ref_end <= contig_length
    UNION ALL
    SELECT aln_id, op_no, op, contig, raw_pos, pos - 1, ref_base || left(bases, -1)
    FROM walk
    JOIN reference_bases USING (contig, pos)
    WHERE pos > 0 AND ref_base = right(bases, 1)
)
SELECT aln_id, op_no, contig, raw_pos, pos,
    ref_base || if(op = 'D', bases, '') AS ref_allele,
    ref_base || if(op = 'I', bases, '') AS alt_allele
FROM walk
JOIN reference_bases USING (contig, pos)
QUALIFY pos = min(pos) OVER (PARTITION BY aln_id, op_no)
