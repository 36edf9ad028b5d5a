-- Every record with the first part of it that is malformed, if any.
SELECT *,
    CASE
        WHEN contig IS NULL OR start_pos IS NULL OR start_pos < 0 THEN 'position'
        WHEN cigar IS NULL
            OR regexp_matches(cigar, '(^|\D)0+\D')
            OR NOT regexp_full_match(cigar, '(\d+H)?(\d+S)?\d+[M=X]((\d+[IDN])?\d+[M=X])*(\d+S)?(\d+H)?') THEN 'cigar'
        WHEN end_pos IS DISTINCT FROM start_pos + list_sum(regexp_extract_all(cigar, '(\d+)[M=XDN]', 1)::HUGEINT[])
            THEN 'end'
        WHEN seq IS NULL
            OR NOT regexp_full_match(seq, '[A-Za-z]+')
            OR length(seq) != list_sum(regexp_extract_all(cigar, '(\d+)[M=XIS]', 1)::HUGEINT[]) THEN 'seq'
        WHEN qual IS NULL OR NOT regexp_full_match(qual, '[!-~]+') OR length(qual) != length(seq) THEN 'qual'
    END AS problem,
    flags & 4 = 0 AND problem IS NULL AS is_sound,
    is_sound AND flags & (256 + 512 + 1024 + 2048) = 0 AND coalesce(mapq BETWEEN 20 AND 254, false) AS is_passing
FROM aligned_reads
