SELECT contig, fragment_no, aln_id,
    greatest(least(end_pos, frag_end) - greatest(start_pos, frag_start), 0) AS overlap_length,
    overlap_length = 0 AS is_padding
FROM (SELECT contig, fragment_no, frag_start, frag_start + length(seq) AS frag_end FROM ref_fragments)
JOIN passing_reads USING (contig)
WHERE start_pos < frag_end + 300 AND frag_start - 300 < end_pos
