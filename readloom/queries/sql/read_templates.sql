SELECT template_id, library, is_pair,
    ends[1].contig AS contig_a, ends[1].five_prime AS pos_a, ends[1].is_reverse AS reverse_a,
    ends[2].contig AS contig_b, ends[2].five_prime AS pos_b, ends[2].is_reverse AS reverse_b,
    score
FROM (
    SELECT template_id, library, is_pair,
        list_sort(list(struct_pack(contig, five_prime, is_reverse))) AS ends,
        sum(score)::BIGINT AS score
    FROM template_reads
    GROUP BY ALL
)
