SELECT aln_id, read_group, contig, start_pos, end_pos, mapq, cigar FROM passing_reads
