WITH records AS (
    SELECT file_name, line_no,
        nullif(f[1], '*') AS read_name,
        f[2]::INT AS flags,
        nullif(f[3], '*') AS contig,
        nullif(f[4]::BIGINT, 0) - 1 AS start_pos,
        CASE WHEN flags & 4 = 0 AND f[6] != '*'
            THEN start_pos + coalesce(list_sum(regexp_extract_all(f[6], '(\d+)[M=XDN]', 1)::BIGINT[]), 0)::BIGINT
        END AS end_pos,
        f[5]::INT AS mapq,
        nullif(f[6], '*') AS cigar,
        if(f[7] = '=', contig, nullif(f[7], '*')) AS mate_contig,
        nullif(f[8]::BIGINT, 0) - 1 AS mate_start,
        upper(nullif(f[10], '*')) AS seq,
        nullif(f[11], '*') AS qual,
        f[12:] AS tags,
        [tag[6:] FOR tag IN tags IF starts_with(tag, 'RG:Z:')][1] AS read_group
    FROM sam_fields
    WHERE is_record
),
declared AS (
    SELECT file_name, entry_name AS read_group, [f[4:] FOR f IN fields IF starts_with(f, 'LB:')][1] AS library
    FROM header_entries
    WHERE entry_type = 'RG'
    QUALIFY row_number() OVER (PARTITION BY file_name, entry_name ORDER BY line_no) = 1
)
SELECT * FROM records LEFT JOIN declared USING (file_name, read_group)
