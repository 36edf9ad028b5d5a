WITH pairs AS (
    SELECT contig, region_start, a.hap_no AS hap_1, b.hap_no AS hap_2,
        greatest(a.log_likelihood, b.log_likelihood) AS better,
        least(a.log_likelihood, b.log_likelihood) AS worse
    FROM haplotype_likelihoods AS a
    JOIN haplotype_likelihoods AS b USING (contig, region_start, aln_id)
    WHERE a.hap_no <= b.hap_no
),
tied AS (
    SELECT contig, region_start, hap_1, hap_2,
        sum(better + log10(0.5 + 0.5 * pow(10, worse - better))) AS log_likelihood,
        count(*) AS read_count
    FROM pairs
    GROUP BY contig, region_start, hap_1, hap_2
    QUALIFY log_likelihood >= max(log_likelihood) OVER (PARTITION BY contig, region_start) - 1e-6
)
SELECT * FROM tied QUALIFY row_number() OVER (PARTITION BY contig, region_start ORDER BY hap_1, hap_2) = 1
