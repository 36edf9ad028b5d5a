SELECT file_name,
    count(*) FILTER (is_record) AS records,
    count(*) FILTER (is_record AND try_cast(f[2] AS INT) & 4 = 0) AS mapped_records,
    sum(if(is_record AND f[10] != '*', length(upper(f[10])), 0))::BIGINT AS base_count,
    count(*) - records AS bad_lines
FROM sam_fields
GROUP BY file_name
