WITH wrong AS (
    SELECT aln_id, pos // 10000 AS fragment_no, count(*) AS bases, count(is_known) AS known_bases
    FROM good_bases
    LEFT JOIN (SELECT DISTINCT contig, pos, true AS is_known FROM known_snps) USING (contig, pos)
    WHERE base != ref_base
    GROUP BY ALL
)
SELECT contig, fragment_no, sample_name,
    count(*) FILTER (NOT is_padding) AS own_reads,
    count(*) FILTER (is_padding) AS padding_reads,
    coalesce(sum(bases), 0)::BIGINT AS mismatches,
    coalesce(sum(known_bases), 0)::BIGINT AS known_mismatches
FROM fragment_reads_padded
JOIN aligned_reads USING (aln_id, contig)
LEFT JOIN read_groups USING (read_group)
LEFT JOIN wrong USING (aln_id, fragment_no)
GROUP BY ALL
