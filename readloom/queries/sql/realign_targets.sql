WITH alleles AS (
    SELECT contig, pos, ref_allele, alt_allele, pos + length(ref_allele) AS allele_end, count(*) AS shown
    FROM indel_evidence
    GROUP BY ALL
),
openings AS (
    SELECT DISTINCT contig, pos AS target_start
    FROM alleles AS own
    ANTI JOIN alleles AS other ON other.contig = own.contig AND other.pos < own.pos AND own.pos < other.allele_end
)
SELECT alleles.contig, target_start, max(allele_end) AS target_end,
    sum(shown)::BIGINT AS evidence_count,
    count(*) AS allele_count
FROM alleles
ASOF JOIN openings ON alleles.contig = openings.contig AND pos >= target_start
GROUP BY ALL
HAVING target_end - target_start <= 3000
