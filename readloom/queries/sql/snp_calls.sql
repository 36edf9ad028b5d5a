WITH rivals AS (
    SELECT contig, pos, base AS alt_allele, count(*) AS alt_depth
    FROM good_bases
    WHERE base != ref_base
    GROUP BY contig, pos, base
    QUALIFY row_number() OVER (PARTITION BY contig, pos ORDER BY count(*) DESC, base) = 1
),
chances AS (
    SELECT *, if(base = ref_base, 1 - error, error / 3) AS on_ref, if(base = alt_allele, 1 - error, error / 3) AS on_alt
    FROM good_bases
    JOIN rivals USING (contig, pos)
),
sites AS (
    SELECT contig, pos, ref_base AS ref_allele, alt_allele, count(*) AS read_depth, alt_depth,
        sum(log10(on_ref)) AS hom_ref, sum(log10((on_ref + on_alt) / 2)) AS het, sum(log10(on_alt)) AS hom_alt
    FROM chances
    GROUP BY ALL
)
SELECT * EXCLUDE (hom_ref, het, hom_alt),
    if(het >= hom_alt, '0/1', '1/1') AS gt,
    10 * (greatest(het, hom_alt) - hom_ref) AS call_qual
FROM sites
WHERE call_qual >= 30
