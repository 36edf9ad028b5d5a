WITH snps AS (
    SELECT DISTINCT contig, pos, ref_base AS old, upper(alt_allele) AS new
    FROM known_snps
    JOIN reference_bases USING (contig, pos)
    WHERE upper(ref_allele) = old AND old != new AND regexp_full_match(old || new, '[ACGT]{2}')
),
sites AS (
    SELECT contig, pos, old, new,
        count(*) FILTER (base = old) AS ref_depth,
        count(*) FILTER (base = new) AS alt_depth,
        [
            sum(log10(if(base = old, 1 - error, error / 3))) FILTER (base IN (old, new)),
            sum(log10((1 - error + error / 3) / 2)) FILTER (base IN (old, new)),
            sum(log10(if(base = new, 1 - error, error / 3))) FILTER (base IN (old, new))
        ] AS scores
    FROM snps
    LEFT JOIN good_bases USING (contig, pos)
    GROUP BY contig, pos, old, new
)
SELECT contig, pos, old AS ref_allele, new AS alt_allele, ref_depth, alt_depth,
    if(ref_depth + alt_depth = 0, './.', ['0/0', '0/1', '1/1'][list_position(scores, list_max(scores))]) AS gt,
    if(ref_depth + alt_depth = 0, NULL, least(10 * (list_max(scores) - list_sort(scores)[2]), 99)) AS gt_qual
FROM sites
