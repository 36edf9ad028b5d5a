SELECT contig, is_known,
    count(*) FILTER (length(ref_allele || alt_allele) = 2) AS snps,
    count(*) FILTER (length(alt_allele) > length(ref_allele)) AS insertions,
    count(*) FILTER (length(alt_allele) < length(ref_allele)) AS deletions,
    count(*) FILTER (ref_allele || alt_allele IN ('AG', 'GA', 'CT', 'TC')) AS transitions,
    transitions / nullif(snps - transitions, 0) AS ti_tv,
    count(*) FILTER (gt = '0/1') AS het_calls,
    count(*) FILTER (gt = '1/1') AS hom_calls
FROM calls_known_ids
GROUP BY contig, is_known
