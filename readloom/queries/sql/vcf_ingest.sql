WITH records AS (
    SELECT file_name, line_no, string_split(regexp_replace(line_text, '\r$', ''), chr(9)) AS f,
        string_split(f[5], ',') AS alternatives,
        string_split([item[4:] FOR item IN string_split(f[8], ';') IF split_part(item, '=', 1) = 'AF'][1], ',') AS afs,
        '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS decimal_number
    FROM vcf_lines
    WHERE NOT starts_with(line_text, '#') AND len(f) >= 8 AND f[1] != ''
        AND regexp_full_match(f[2], '\d{1,9}') AND try_cast(f[2] AS BIGINT) > 0
        AND regexp_full_match(f[4], '[ACGTNacgtn]+')
)
SELECT file_name, line_no, alt_no::INT AS alt_no, f[1] AS contig, f[2]::BIGINT - 1 AS pos,
    nullif(f[3], '.') AS variant_id,
    upper(f[4]) AS ref_allele,
    upper(alternatives[alt_no]) AS alt_allele,
    if(regexp_full_match(f[6], decimal_number), f[6], NULL)::DOUBLE AS site_qual,
    nullif(f[7], '.') AS filters,
    if(regexp_full_match(afs[alt_no], decimal_number), afs[alt_no], NULL)::DOUBLE AS allele_freq
FROM (SELECT *, generate_subscripts(alternatives, 1) AS alt_no FROM records)
WHERE regexp_full_match(alternatives[alt_no], '[ACGTNacgtn]+')
