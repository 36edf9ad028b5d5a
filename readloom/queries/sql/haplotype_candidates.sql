WITH plain AS (
    SELECT contig, region_start, contig_seq[region_start + 1 : region_end] AS hap_seq, true AS is_reference
    FROM active_regions
    JOIN contigs USING (contig)
),
shown AS (
    SELECT contig, region_start, region_seq AS hap_seq, count(*) AS reads
    FROM region_reads
    WHERE is_spanning
    GROUP BY ALL
)
SELECT contig, region_start, (row_number() OVER by_support - 1)::INT AS hap_no, hap_seq, coalesce(reads, 0) AS support
FROM plain
FULL JOIN shown USING (contig, region_start, hap_seq)
WHERE is_reference OR (reads >= 2 AND regexp_full_match(hap_seq, '[ACGT]+'))
WINDOW by_support AS (PARTITION BY contig, region_start ORDER BY is_reference NULLS LAST, reads DESC, hap_seq)
QUALIFY hap_no <= 7
