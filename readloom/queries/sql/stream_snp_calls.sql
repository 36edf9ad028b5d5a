SELECT * FROM snp_calls
