WITH best AS (
    SELECT contig, pos, ref_allele, alt_allele, count(DISTINCT aln_id) AS alt_depth, list(aln_id) AS shown_by
    FROM indel_evidence
    GROUP BY contig, pos, ref_allele, alt_allele
    QUALIFY row_number() OVER (PARTITION BY contig, pos ORDER BY alt_depth DESC, ref_allele, alt_allele) = 1
),
sites AS (
    SELECT contig, pos, ref_allele, alt_allele, count(*) AS read_depth, alt_depth,
        alt_depth * log10(0.001) + (read_depth - alt_depth) * log10(0.999) AS hom_ref,
        read_depth * log10(0.5) AS het,
        alt_depth * log10(0.999) + (read_depth - alt_depth) * log10(0.001) AS hom_alt
    FROM best
    JOIN passing_reads USING (contig)
    WHERE (start_pos <= pos AND end_pos > pos + length(ref_allele)) OR list_contains(shown_by, aln_id)
    GROUP BY contig, pos, ref_allele, alt_allele, alt_depth
)
SELECT * EXCLUDE (hom_ref, het, hom_alt),
    if(het >= hom_alt, '0/1', '1/1') AS gt,
    10 * (greatest(het, hom_alt) - hom_ref) AS call_qual
FROM sites
WHERE call_qual >= 30
