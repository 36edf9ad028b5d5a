WITH known AS (
    SELECT source_file, contig, pos, upper(ref_allele) AS old, coalesce(upper(alt_allele), '') AS new
    FROM (SELECT * FROM known_snps UNION ALL BY NAME SELECT * FROM known_indels)
),
classified AS (
    SELECT known.*,
        CASE
            WHEN old = new OR NOT regexp_full_match(old || ' ' || new, '[ACGT]+ [ACGT]+') THEN 'invalid'
            WHEN length(old) = length(new) THEN if(length(old) = 1, 'snp', 'mnp')
            WHEN old = new[1] THEN 'insertion'
            WHEN new = old[1] THEN 'deletion'
            ELSE 'complex'
        END AS variant_class,
        CASE
            WHEN pos < 0 OR pos >= coalesce(contig_length, 0) THEN 'off_reference'
            WHEN substr(contig_seq, pos + 1, length(old)) = old THEN 'match'
            ELSE 'mismatch'
        END AS ref_status
    FROM known
    LEFT JOIN contigs USING (contig)
)
SELECT source_file, variant_class, ref_status,
    count(*) AS row_count,
    count(DISTINCT (contig, pos)) AS site_count,
    max(if(variant_class = 'invalid', 0, abs(length(old) - length(new))))::INT AS max_indel_length
FROM classified
GROUP BY ALL
