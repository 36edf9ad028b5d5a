WITH sizes AS (
    SELECT forward.library, backward.end_pos - forward.start_pos AS size,
        quantile_disc(size, 0.5) OVER (PARTITION BY forward.library) AS median_size
    FROM template_reads AS forward
    JOIN template_reads AS backward USING (template_id, contig)
    WHERE forward.is_passing AND backward.is_passing AND NOT forward.is_reverse AND backward.is_reverse AND size > 0
)
SELECT library, count(*) AS pairs, min(size) AS min_size, median_size, max(size) AS max_size, avg(size) AS mean_size,
    quantile_disc(abs(size - median_size), 0.5) AS median_deviation
FROM sizes
GROUP BY library, median_size
