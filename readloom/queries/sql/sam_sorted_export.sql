SELECT aln_id,
    row_number() OVER (ORDER BY contig NULLS LAST, start_pos NULLS LAST, aln_id) AS record_no,
    array_to_string([if(field != '', field, '*') FOR field IN mandatory] || optional, chr(9)) AS line_text
FROM (
    SELECT *,
        [
            read_name, flags::VARCHAR, contig, coalesce(start_pos + 1, 0)::VARCHAR, coalesce(mapq, 255)::VARCHAR, cigar,
            if(mate_contig = contig AND contig != '', '=', mate_contig), coalesce(mate_start + 1, 0)::VARCHAR, '0',
            seq, qual
        ] AS mandatory,
        [tag FOR tag IN list_append(tags, 'RG:Z:' || read_group) IF tag IS NOT NULL] AS optional
    FROM aligned_reads
)
