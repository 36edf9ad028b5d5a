-- The lines that are neither header nor blank, split into fields, and whether they are records.
SELECT file_name, line_no, string_split(regexp_replace(line_text, '\r$', ''), chr(9)) AS f,
    len(f) >= 11
        AND NOT list_contains(f[:11], '')
        AND list_bool_and([regexp_full_match(f[i], '\d{1,9}') FOR i IN [2, 4, 5, 8]])
        AND try_cast(f[5] AS BIGINT) <= 255
        AND regexp_full_match(f[6], '\*|(\d{1,9}[MIDNSHP=X])+')
        AND (f[11] = '*' OR length(f[11]) = length(f[10])) AS is_record
FROM sam_lines
WHERE line_text NOT IN ('', chr(13)) AND NOT starts_with(line_text, '@')
