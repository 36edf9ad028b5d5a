"""Short-read variant calling on Spark: from aligned reads to a VCF file."""

__version__ = "0.1.0"
