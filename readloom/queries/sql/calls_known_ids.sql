SELECT contig, pos, ref_allele, alt_allele, gt,
    count(source_file) > 0 AS is_known,
    min(variant_id) AS variant_id,
    max(allele_freq) AS allele_freq
FROM (SELECT * FROM snp_calls UNION ALL SELECT * FROM indel_calls)
LEFT JOIN (SELECT * REPLACE (upper(ref_allele) AS ref_allele, upper(alt_allele) AS alt_allele) FROM known_snps)
    USING (contig, pos, ref_allele, alt_allele)
GROUP BY ALL
