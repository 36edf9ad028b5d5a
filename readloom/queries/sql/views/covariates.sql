-- Every base of a sound read with what recalibration knows about it.
SELECT aln_id, place, read_group,
    upper(seq[place]) AS base,
    ascii(qual[place]) - 33 AS quality,
    flags & 16 != 0 AS is_reverse,
    (if(is_reverse, length(seq) + 1 - place, place) * if(flags & 128 != 0, -1, 1))::INT AS read_cycle,
    if(abs(read_cycle) = 1, 'N', upper(seq[place + if(is_reverse, 1, -1)])) || base AS two_bases,
    CASE
        WHEN NOT regexp_full_match(two_bases, '[ACGT]+') THEN 'NN'
        WHEN is_reverse THEN translate(two_bases, 'ACGT', 'TGCA')
        ELSE two_bases
    END AS context
FROM (SELECT *, 1 + unnest(range(length(seq))) AS place FROM checked_reads WHERE is_sound)
