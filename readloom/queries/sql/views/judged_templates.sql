SELECT *,
    count(*) OVER place AS copies,
    row_number() OVER (place ORDER BY score DESC, template_id) > 1 OR NOT is_pair AND EXISTS (
        SELECT 1 FROM template_reads AS mate
        WHERE mate.is_pair
            AND mate.library IS NOT DISTINCT FROM own.library
            AND mate.contig = contig_a AND mate.five_prime = pos_a AND mate.is_reverse = reverse_a
    ) AS is_duplicate
FROM read_templates AS own
WINDOW place AS (PARTITION BY library, contig_a, pos_a, reverse_a, contig_b, pos_b, reverse_b)
