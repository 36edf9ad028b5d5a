-- The indel steps left for as long as its anchor equals its last base.
WITH RECURSIVE walk AS (
    SELECT row_number() OVER () AS row_no, variant_id, source_file, contig, pos,
        length(old) > 1 AS is_deletion,
        old[2:] || new[2:] AS bases
    FROM (SELECT *, upper(ref_allele) AS old, upper(alt_allele) AS new FROM known_indels)
    JOIN contigs USING (contig)
    WHERE regexp_full_match(old || ' ' || new, '[ACGT]+ [ACGT]+') AND (old = new[1] OR new = old[1])
        AND length(bases) BETWEEN 1 AND 500 AND pos >= 0 AND substr(contig_seq, pos + 1, length(old)) = old
    UNION ALL
    SELECT row_no, variant_id, source_file, contig, pos - 1, is_deletion, ref_base || left(bases, -1)
    FROM walk
    JOIN reference_bases USING (contig, pos)
    WHERE pos > 0 AND ref_base = right(bases, 1)
)
SELECT contig, pos,
    ref_base || if(is_deletion, bases, '') AS ref_allele,
    ref_base || if(is_deletion, '', bases) AS alt_allele,
    min(variant_id) AS variant_id,
    list_sort(list(DISTINCT source_file)) AS source_files
FROM (SELECT * FROM walk QUALIFY pos = min(pos) OVER (PARTITION BY row_no))
JOIN reference_bases USING (contig, pos)
GROUP BY ALL
