"""Column expressions over reads, alignments and alleles."""
