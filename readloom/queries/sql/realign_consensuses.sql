WITH candidates AS (
    SELECT contig, target_start, target_end, pos, ref_allele, alt_allele, count(DISTINCT aln_id) AS support
    FROM indel_evidence
    JOIN realign_targets USING (contig)
    WHERE target_start <= pos AND pos < target_end
    GROUP BY ALL
)
SELECT contig, target_start, target_end,
    (row_number() OVER by_support)::INT AS consensus_no,
    pos, ref_allele, alt_allele, support,
    contig_seq[greatest(target_start - 300, 0) + 1 : pos]
        || alt_allele
        || contig_seq[pos + length(ref_allele) + 1 : target_end + 300] AS consensus_seq
FROM candidates
JOIN contigs USING (contig)
WINDOW by_support AS (PARTITION BY contig, target_start ORDER BY support DESC, pos, ref_allele, alt_allele)
QUALIFY consensus_no <= 30
