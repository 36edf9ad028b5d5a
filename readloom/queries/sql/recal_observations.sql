SELECT read_group, quality, read_cycle, context,
    count(*) AS observations,
    count(*) FILTER (base != ref_base) AS mismatches,
    -10 * log10((mismatches + 1) / (observations + 2)) AS empirical_quality
FROM covariates
JOIN (SELECT aln_id, place, flags, contig, pos, ref_base FROM comparable_bases) USING (aln_id, place)
ANTI JOIN known_snps USING (contig, pos)
WHERE flags & (256 + 512 + 1024 + 2048) = 0
GROUP BY read_group, quality, read_cycle, context
