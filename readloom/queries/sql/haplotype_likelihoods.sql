WITH letters AS (
    SELECT *, 1 + unnest(range(least(length(region_seq), length(hap_seq)))) AS place
    FROM region_reads
    JOIN haplotype_candidates USING (contig, region_start)
    WHERE is_spanning
)
SELECT contig, region_start, aln_id, hap_no,
    sum(log10(if(region_seq[place] = hap_seq[place], 1 - error, error / 3)))
        - 3 * max(abs(length(region_seq) - length(hap_seq))) AS log_likelihood
FROM (SELECT *, pow(10, -greatest(ascii(region_qual[place]) - 33, 6) / 10) AS error FROM letters)
GROUP BY ALL
