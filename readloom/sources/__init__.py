"""Readers for SAM, BAM, FASTA and VCF files and for Parquet tables."""
