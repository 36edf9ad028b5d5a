SELECT aln_id, problem FROM checked_reads WHERE flags & 4 = 0 AND problem IS NOT NULL
