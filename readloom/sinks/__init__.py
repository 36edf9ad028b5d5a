"""Writers for VCF and SAM text, Parquet tables, and incrementally updated tables."""
