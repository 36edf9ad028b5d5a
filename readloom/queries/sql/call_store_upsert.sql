WITH latest AS (
    SELECT * FROM archived_calls
    QUALIFY row_number() OVER (
        PARTITION BY sample_name, contig, pos, upper(ref_allele), upper(alt_allele)
        ORDER BY called_at DESC, call_id DESC
    ) = 1
)
SELECT sample_name, contig, pos, upper(ref_allele) AS ref_allele, upper(alt_allele) AS alt_allele, call_id,
    if(contains(latest.gt, '0'), '0/1', '1/1') AS gt,
    read_depth, alt_depth, call_qual, called_at
FROM latest
WHERE replace(latest.gt, '|', '/') IN ('0/1', '1/0', '1/1')
