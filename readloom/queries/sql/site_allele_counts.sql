SELECT contig, pos, ref_base,
    count(*) AS read_depth,
    count(*) FILTER (base = 'A') AS count_a,
    count(*) FILTER (base = 'C') AS count_c,
    count(*) FILTER (base = 'G') AS count_g,
    count(*) FILTER (base = 'T') AS count_t,
    count(*) FILTER (is_reverse) AS reverse_count,
    sum(quality)::BIGINT AS quality_sum
FROM good_bases
GROUP BY ALL
