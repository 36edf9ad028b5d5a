SELECT contig,
    (row_number() OVER (ORDER BY contig) - 1)::INT AS contig_index,
    contig_length,
    count(*) AS read_count,
    sum((end_pos > contig_length)::INT)::BIGINT AS overhanging_reads
FROM passing_reads
LEFT JOIN contigs USING (contig)
GROUP BY contig, contig_length
