SELECT aln_id, library, contig,
    if(is_reverse, end_pos - 1 + clipped, start_pos - clipped)::BIGINT AS five_prime,
    is_reverse,
    coalesce(list_sum([ascii(c) - 33 FOR c IN string_split(qual, '') IF ascii(c) - 33 >= 15]), 0)::BIGINT AS score
FROM (
    SELECT *,
        flags & 16 != 0 AS is_reverse,
        if(is_reverse, regexp_extract(cigar, '(\d+[SH])*$'), regexp_extract(cigar, '^(\d+[SH])*')) AS clips,
        coalesce(list_sum(regexp_extract_all(clips, '\d+')::BIGINT[]), 0) AS clipped
    FROM checked_reads
    WHERE is_sound AND flags & (256 + 2048) = 0
)
