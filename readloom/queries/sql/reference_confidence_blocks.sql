WITH sites AS (
    SELECT contig, pos,
        count(*) AS depth,
        10 * sum(log10(if(base = ref_base, 1 - error, error / 3) / ((1 - error + error / 3) / 2))) AS confidence,
        CASE WHEN confidence < 20 THEN 'low' WHEN confidence < 50 THEN 'medium' ELSE 'high' END AS band
    FROM good_bases
    ANTI JOIN snp_calls USING (contig, pos)
    ANTI JOIN indel_calls USING (contig, pos)
    GROUP BY contig, pos
)
SELECT contig, min(pos) AS block_start, max(pos) + 1 AS block_end, band, min(depth) AS min_depth
FROM (SELECT *, pos - row_number() OVER (PARTITION BY contig, band ORDER BY pos) AS run FROM sites)
GROUP BY contig, band, run
