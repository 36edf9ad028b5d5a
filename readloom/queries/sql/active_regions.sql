WITH covered AS (
    SELECT contig, pos, bool_or(pos = site) AS is_site
    FROM (SELECT contig, pos AS site, unnest(range(pos - 10, pos + 11)) AS pos FROM activity_profile WHERE is_active)
    SEMI JOIN reference_bases USING (contig, pos)
    GROUP BY contig, pos
),
runs AS (SELECT *, pos - row_number() OVER (PARTITION BY contig ORDER BY pos) AS run FROM covered),
pieces AS (SELECT *, (pos - min(pos) OVER (PARTITION BY contig, run)) // 60 AS piece FROM runs)
SELECT contig, min(pos) AS region_start, max(pos) + 1 AS region_end, count(*) FILTER (is_site) AS active_sites
FROM pieces
GROUP BY contig, run, piece
