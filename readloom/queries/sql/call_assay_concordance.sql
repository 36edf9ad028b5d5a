WITH labels AS (
    SELECT contig, pos, upper(ref_allele) AS ref_allele, upper(alt_allele) AS alt_allele,
        last(confirmed ORDER BY assayed_at, assay_id) AS is_real
    FROM site_assays
    WHERE confirmed IS NOT NULL
    GROUP BY ALL
),
assayed AS (
    SELECT is_real, coalesce(call_qual, 0) AS call_qual
    FROM labels
    LEFT JOIN snp_calls USING (contig, pos, ref_allele, alt_allele)
)
SELECT min_qual,
    count(*) FILTER (is_real AND call_qual >= min_qual) AS true_pos,
    count(*) FILTER (NOT is_real AND call_qual >= min_qual) AS false_pos,
    count(*) FILTER (is_real AND call_qual < min_qual) AS false_neg,
    count(*) FILTER (NOT is_real AND call_qual < min_qual) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS call_precision,
    true_pos / nullif(true_pos + false_neg, 0) AS call_recall
FROM (SELECT unnest([30, 50, 100, 200, 400]) AS min_qual)
LEFT JOIN (SELECT *, unnest([30, 50, 100, 200, 400]) AS min_qual FROM assayed) USING (min_qual)
GROUP BY min_qual
