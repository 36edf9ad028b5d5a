WITH placed AS (
    SELECT *, max(line_no) FILTER (starts_with(line_text, '>')) OVER so_far AS header_no
    FROM fasta_lines
    WHERE NOT starts_with(line_text, ';')
    WINDOW so_far AS (PARTITION BY file_name ORDER BY line_no)
),
records AS (
    SELECT file_name, header_no,
        regexp_extract(arg_min(line_text, line_no), '^>([^[:space:]]*)', 1) AS contig,
        string_agg(upper(regexp_replace(line_text, '[[:space:]]', '', 'g')), '' ORDER BY line_no)
            FILTER (line_no > header_no) AS bases
    FROM placed
    GROUP BY ALL
)
SELECT * FROM records
WHERE contig != '' AND bases != ''
QUALIFY row_number() OVER (PARTITION BY contig ORDER BY file_name, header_no) = 1
