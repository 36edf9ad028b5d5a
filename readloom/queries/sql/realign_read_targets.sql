SELECT aln_id, contig, min(target_start) AS target_start, min(target_end) AS target_end, count(*) AS overlapped_targets
FROM passing_reads
JOIN realign_targets USING (contig)
WHERE start_pos < target_end AND target_start < end_pos
GROUP BY aln_id, contig
