SELECT DISTINCT sample_name, 1::BIGINT AS line_no, '##fileformat=VCFv4.1' AS line_text FROM call_store_upsert
UNION ALL
SELECT DISTINCT sample_name, 2, replace('#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT ', ' ', chr(9)) || sample_name
FROM call_store_upsert
UNION ALL
SELECT sample_name,
    2 + row_number() OVER (PARTITION BY sample_name ORDER BY contig, pos, ref_allele, alt_allele),
    concat_ws(
        chr(9), contig, pos + 1, '.', ref_allele, alt_allele,
        if(isfinite(call_qual), floor(call_qual)::HUGEINT::VARCHAR, '.'),
        '.', '.', 'GT:DP', gt || ':' || coalesce(read_depth::VARCHAR, '.')
    )
FROM call_store_upsert
