WITH overlapping AS (
    SELECT * FROM active_regions
    JOIN passing_reads USING (contig)
    WHERE start_pos < region_end AND region_start < end_pos
),
bases AS (
    SELECT aln_id, read_offset + 1 + i AS place, if(op = 'I', ref_start - 1, ref_start + i) AS pos
    FROM (SELECT *, unnest(range(op_length)) AS i FROM cigar_operations WHERE op IN ('M', '=', 'X', 'I'))
)
SELECT contig, region_start, aln_id,
    start_pos <= region_start AND end_pos >= region_end AS is_spanning,
    string_agg(if(region_start <= pos AND pos < region_end, upper(seq[place]), ''), '' ORDER BY place) AS region_seq,
    string_agg(if(region_start <= pos AND pos < region_end, qual[place], ''), '' ORDER BY place) AS region_qual
FROM overlapping
JOIN bases USING (aln_id)
GROUP BY ALL
