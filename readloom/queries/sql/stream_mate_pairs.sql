WITH mates AS (SELECT * FROM aligned_reads WHERE flags & (1 + 256 + 2048) = 1 AND read_name IS NOT NULL)
SELECT a.aln_id AS first_id, b.aln_id AS second_id, coalesce(a.read_name, b.read_name) AS read_name,
    if((a.flags | b.flags) & 4 = 0 AND a.contig = b.contig, abs(a.start_pos - b.start_pos), NULL) AS start_distance
FROM (SELECT * FROM mates WHERE flags & 128 = 0) AS a
FULL JOIN (SELECT * FROM mates WHERE flags & 128 != 0) AS b
    ON a.read_name = b.read_name
    AND a.read_group IS NOT DISTINCT FROM b.read_group
    AND abs(epoch_us(a.aligned_at) - epoch_us(b.aligned_at)) <= 600000000
