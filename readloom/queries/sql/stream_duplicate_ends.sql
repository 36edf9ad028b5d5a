SELECT library, contig, five_prime, is_reverse,
    count(*) AS read_count,
    first(aln_id ORDER BY score DESC, aln_id) AS best_aln_id,
    max(score) AS best_score
FROM duplicate_keys
GROUP BY ALL
HAVING read_count > 1
