WITH sites AS (SELECT *, lag(pos) OVER (PARTITION BY contig ORDER BY pos) AS previous FROM snp_calls WHERE gt = '0/1'),
sides AS (
    SELECT aln_id, contig, pos, previous, base = ref_allele AS side
    FROM good_bases
    JOIN sites USING (contig, pos)
    WHERE base IN (ref_allele, alt_allele)
),
votes AS (
    SELECT here.contig, here.pos, sum(if(here.side = earlier.side, 1, -1)) AS margin
    FROM sides AS here
    JOIN sides AS earlier ON earlier.aln_id = here.aln_id AND earlier.pos = here.previous
    GROUP BY ALL
),
blocks AS (
    SELECT *, max(pos) FILTER (coalesce(abs(margin), 0) < 2) OVER (PARTITION BY contig ORDER BY pos) AS block_start
    FROM sites
    LEFT JOIN votes USING (contig, pos)
)
SELECT contig, pos, block_start,
    count(*) OVER own AS block_sites,
    if(count(*) FILTER (margin <= -2) OVER (own ORDER BY pos) % 2 = 0, '0|1', '1|0') AS phased_gt
FROM blocks
WINDOW own AS (PARTITION BY contig, block_start)
