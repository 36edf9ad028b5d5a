SELECT contig,
    (row_number() OVER (ORDER BY file_name, header_no) - 1)::INT AS contig_index,
    length(bases) AS contig_length,
    len(regexp_extract_all(bases, '[GC]')) AS gc_bases,
    len(regexp_extract_all(bases, '[^ACGT]')) AS unknown_bases,
    len(regexp_extract_all(bases, 'N+')) AS gap_count,
    md5(bases) AS checksum
FROM fasta_records
