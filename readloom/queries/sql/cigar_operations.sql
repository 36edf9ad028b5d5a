WITH tokens AS (
    SELECT aln_id, start_pos,
        generate_subscripts(regexp_extract_all(cigar, '\D'), 1) - 1 AS op_no,
        unnest(regexp_extract_all(cigar, '\D')) AS op,
        unnest(regexp_extract_all(cigar, '\d+'))::INT AS op_length
    FROM checked_reads
    WHERE is_sound
),
steps AS (
    SELECT *, if(contains('M=XIS', op), op_length, 0) AS in_read, if(contains('M=XDN', op), op_length, 0) AS on_contig
    FROM tokens
)
SELECT aln_id, op_no::INT AS op_no, op, op_length,
    (sum(in_read) OVER so_far - in_read)::INT AS read_offset,
    (start_pos + sum(on_contig) OVER so_far - on_contig)::BIGINT AS ref_start,
    ref_start + on_contig AS ref_end
FROM steps
WINDOW so_far AS (PARTITION BY aln_id ORDER BY op_no)
