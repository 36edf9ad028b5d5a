SELECT entry_type, entry_name,
    count(DISTINCT file_name) AS file_count,
    count(DISTINCT list_sort(list_distinct(fields))) AS definitions,
    definitions > 1 AS is_conflict,
    first(entry_text ORDER BY file_name, line_no) AS line_text
FROM header_entries
GROUP BY entry_type, entry_name
