SELECT file_name, line_no,
    regexp_replace(line_text, '\r$', '') AS entry_text,
    string_split(entry_text, chr(9)) AS fields,
    fields[1][2:] AS entry_type,
    [f[4:] FOR f IN fields IF starts_with(f, if(entry_type = 'SQ', 'SN:', 'ID:'))][1] AS entry_name
FROM sam_lines
WHERE fields[1] IN ('@SQ', '@RG') AND entry_name IS NOT NULL
