SELECT *, pos // 10000 AS fragment_no FROM (SELECT * FROM snp_calls UNION ALL SELECT * FROM indel_calls)
