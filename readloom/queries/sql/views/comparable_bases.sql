-- The aligned A, C, G and T of sound reads, of quality 6 or more, over a reference A, C, G or T.
WITH aligned AS (
    SELECT aln_id, read_offset + 1 + unnest(range(op_length)) AS place, ref_start + unnest(range(op_length)) AS pos
    FROM cigar_operations
    WHERE op IN ('M', '=', 'X')
)
SELECT aln_id, place, read_group, flags, mapq, is_passing, contig, pos, ref_base,
    flags & 16 != 0 AS is_reverse,
    upper(seq[place]) AS base,
    ascii(qual[place]) - 33 AS quality
FROM aligned
JOIN checked_reads USING (aln_id)
JOIN reference_bases USING (contig, pos)
WHERE contains('ACGT', base) AND contains('ACGT', ref_base) AND quality >= 6
