"""DataFrame transformations used by the jobs.

Utilities:        skew, ordering, intervals, components
Inputs:           genome, filtering, alignments, fragments, dictionaries, known_sites
Preprocessing:    mates, duplicates, indels, realignment, findings, recalibration
Variant calling:  pileup, calling, regions, haplotypes, assembly, sites, phasing
Quality control:  libraries, optical, coverage, call_quality, learning
"""
