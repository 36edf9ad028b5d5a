SELECT contig, pos, ref_allele, alt_allele,
    count(*) FILTER (gt = '0/1') AS het_samples,
    count(*) FILTER (gt = '1/1') AS hom_samples,
    list(sample_name ORDER BY sample_name) AS carriers,
    (het_samples + 2 * hom_samples) / (SELECT 2 * count(DISTINCT sample_name) FROM archived_calls) AS allele_freq
FROM call_store_upsert
GROUP BY contig, pos, ref_allele, alt_allele
