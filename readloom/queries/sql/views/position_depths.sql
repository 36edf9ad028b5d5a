-- Every reference position with the number of passing reads that align a base to it.
WITH covered AS (
    SELECT contig, unnest(range(ref_start, ref_end)) AS pos, aln_id
    FROM cigar_operations
    JOIN passing_reads USING (aln_id)
    WHERE op IN ('M', '=', 'X')
)
SELECT contig, pos, ref_base, count(aln_id) AS read_depth
FROM reference_bases
LEFT JOIN covered USING (contig, pos)
GROUP BY ALL
