SELECT read_group,
    count(DISTINCT (contig, pos)) AS site_count,
    count(*) FILTER (base = ref_allele) AS ref_bases,
    count(*) FILTER (base = alt_allele) AS alt_bases,
    count(*) - ref_bases - alt_bases AS other_bases,
    ref_bases / count(*) AS ref_share
FROM good_bases
JOIN snp_calls USING (contig, pos)
WHERE quality >= 20 AND read_depth >= 10 AND 5 * alt_depth >= 4 * read_depth
GROUP BY read_group
