SELECT contig, frag_start // 10000 AS fragment_no, frag_start, substr(bases, frag_start + 1, 10000) AS seq,
    length(bases) AS contig_length
FROM (SELECT *, unnest(range(0, length(bases), 10000)) AS frag_start FROM fasta_records)
