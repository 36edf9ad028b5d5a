WITH sites AS (
    SELECT contig, pos, alt_allele,
        call_qual / read_depth AS qual_by_depth,
        sqrt(avg(mapq * mapq)) AS rms_mapq,
        1 + count(*) FILTER (base = ref_allele AND NOT is_reverse) AS a,
        1 + count(*) FILTER (base = ref_allele AND is_reverse) AS b,
        1 + count(*) FILTER (base = alt_allele AND NOT is_reverse) AS c,
        1 + count(*) FILTER (base = alt_allele AND is_reverse) AS d
    FROM snp_calls
    JOIN good_bases USING (contig, pos)
    GROUP BY ALL
)
SELECT contig, pos, alt_allele, qual_by_depth, rms_mapq,
    ln(a * d / (b * c) + b * c / (a * d))
        + ln(least(a, b) / greatest(a, b))
        - ln(least(c, d) / greatest(c, d)) AS strand_odds,
    coalesce(nullif(concat_ws(
        ';',
        if(qual_by_depth < 2, 'low_qd', NULL),
        if(rms_mapq < 40, 'low_mq', NULL),
        if(strand_odds > 3, 'strand_bias', NULL)
    ), ''), 'PASS') AS filters
FROM sites
