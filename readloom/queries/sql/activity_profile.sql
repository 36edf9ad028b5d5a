WITH sites AS (
    SELECT contig, pos, count(*) AS read_depth, count(*) FILTER (base != ref_base) + coalesce(max(gaps), 0) AS evidence
    FROM good_bases
    LEFT JOIN (SELECT contig, pos, count(*) AS gaps FROM indel_evidence GROUP BY ALL) USING (contig, pos)
    GROUP BY contig, pos
)
SELECT *,
    sum(evidence) OVER nearby / sum(read_depth) OVER nearby AS activity,
    40 * sum(evidence) OVER nearby > sum(read_depth) OVER nearby AS is_active
FROM sites
WINDOW nearby AS (PARTITION BY contig ORDER BY pos RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING)
