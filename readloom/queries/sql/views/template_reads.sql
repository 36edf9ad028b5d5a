-- The candidates for duplicate marking, each with the pair or single that it belongs to.
SELECT keys.*, read_group, read_name, start_pos, end_pos, is_passing,
    read_name IS NOT NULL AND count(*) OVER name = 2 AND sum(flags & 128) OVER name = 128 AS is_pair,
    if(is_pair, min(aln_id) OVER name, aln_id) AS template_id
FROM duplicate_keys AS keys
JOIN checked_reads USING (aln_id)
WINDOW name AS (PARTITION BY keys.library, read_group, read_name)
