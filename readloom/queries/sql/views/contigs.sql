SELECT contig, max(contig_length) AS contig_length, upper(string_agg(seq, '' ORDER BY fragment_no)) AS contig_seq
FROM ref_fragments
GROUP BY contig
