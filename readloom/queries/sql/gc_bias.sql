WITH windows AS (
    SELECT contig, pos // 100 AS window_no, count(*) FILTER (ref_base IN ('G', 'C'))::INT AS gc_percent
    FROM reference_bases
    WHERE contains('ACGT', ref_base)
    GROUP BY ALL
    HAVING count(*) = 100
),
starts AS (SELECT contig, start_pos // 100 AS window_no, count(*) AS reads FROM passing_reads GROUP BY ALL),
levels AS (
    SELECT gc_percent, count(*) AS window_count, coalesce(sum(reads), 0)::BIGINT AS read_starts
    FROM windows
    LEFT JOIN starts USING (contig, window_no)
    GROUP BY gc_percent
)
SELECT *,
    read_starts / window_count / nullif(sum(read_starts) OVER () / sum(window_count) OVER (), 0) AS relative_coverage
FROM levels
