SELECT contig,
    count(*) AS site_count,
    avg(read_depth) AS mean_depth,
    quantile_disc(read_depth, 0.5) AS median_depth,
    max(read_depth) AS max_depth,
    count(*) FILTER (read_depth >= 1) AS sites_1x,
    count(*) FILTER (read_depth >= 10) AS sites_10x,
    count(*) FILTER (read_depth >= 30) AS sites_30x
FROM position_depths
WHERE contains('ACGT', ref_base)
GROUP BY contig
