SELECT aln_id, read_name, library, marked.flags, contig, start_pos
FROM aligned_reads
JOIN mark_duplicates AS marked USING (aln_id)
WHERE NOT is_duplicate
