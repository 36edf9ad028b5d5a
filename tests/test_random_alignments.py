"""Randomized tests using alignments with arbitrary CIGARs on a repetitive genome to exercise ties and edge cases."""

import random

import pytest

from readloom.sources.schemas import TABLES
from tests.builders import (
    make_fragment_rows,
    known,
    assign_alignment_ids,
    read,
    write_dataset,
)
from tests.compare import assert_same_rows
from tests.model import ReferenceModel
from tests.running import submit_selected_queries

QUERIES = [
    "haplotype_genotypes",
    "haplotype_gapped_likelihoods",
    "realign_reads_known",
    "realign_reads",
    "realign_scores",
    "reference_confidence_blocks",
    "region_reads",
    "active_regions",
    "het_site_phasing",
    "optical_duplicate_clusters",
    "duplicate_metrics",
    "indel_left_align",
    "mismatch_tags",
    "base_pileup",
]


def random_genome(rng):
    def generate_repeats(length):
        units = [
            "".join(rng.choices("AAACCcGN", k=rng.randint(1, 3))) for _ in range(length)
        ]
        return "".join(unit * rng.randint(1, 5) for unit in units)[:length]

    return {
        "1": generate_repeats(1150),
        "2": generate_repeats(40),
        "3": generate_repeats(6),
    }


def random_read(rng, genome):
    contig = rng.choices(list(genome), [12, 2, 1])[0]
    start = rng.randrange(len(genome[contig]))
    cigar_ops = [(rng.randint(1, 25), rng.choice("MMM=X"))]
    for _ in range(rng.choice([0, 0, 0, 1, 1, 3])):
        cigar_ops += [
            (rng.choice([1, 1, 2, 3, 30]), rng.choice("IIDDN")),
            (rng.randint(1, 25), "M"),
        ]
    leading_clips, trailing_clips = (
        rng.choice([[], [], [(2, "S")], [(1, "H"), (1, "S")]]) for _ in range(2)
    )
    cigar_ops = leading_clips + cigar_ops + trailing_clips[::-1]

    pos, bases = start, ""
    for length, op in cigar_ops:
        bases += (
            genome[contig][pos : pos + length].ljust(length, "T")
            if op in "M=XIS"
            else ""
        )
        pos += length if op in "M=XDN" else 0
    bases = "".join(rng.choice("ACT") if rng.random() < 0.1 else base for base in bases)
    cigar = (
        f"{len(bases)}M"
        if rng.random() < 0.3
        else "".join(f"{length}{op}" for length, op in cigar_ops)
    )
    return read(
        start,
        cigar,
        bases,
        contig=contig,
        qual="".join(rng.choices("!'5III", k=len(bases))),
    )


def random_tables(seed):
    rng = random.Random(seed)
    genome, reads = random_genome(rng), []
    for _ in range(200):
        mates = [
            random_read(rng, genome) | {"flags": pair_flags + rng.choice([0, 16])}
            for pair_flags in (65, 129)
        ]
        for _ in range(rng.choice([1, 1, 1, 2, 6])):
            name = f"FC:1:1:{rng.randrange(400)}:{rng.randrange(400)}"
            reads += [
                mate | {"read_name": name} for mate in mates if rng.random() < 0.9
            ]

    indels = []
    for pos in rng.sample(range(len(genome["1"])), 150):
        long_allele = genome["1"][pos : pos + rng.randint(2, 4)]
        indels.append(known(pos, *rng.sample([long_allele, long_allele[0]], 2)))
    return {
        "aligned_reads": assign_alignment_ids(reads),
        "ref_fragments": make_fragment_rows(genome, 97),
        "known_indels": indels,
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("random"), random_tables(seed=1))


@pytest.fixture(scope="module")
def results(request, spark, folder):
    return submit_selected_queries(request, spark, folder)


@pytest.fixture(scope="module")
def model(folder):
    return ReferenceModel.load(folder, TABLES)


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_model(results, model, query):
    rows = results[query].result()
    assert len(rows) > 0
    assert_same_rows(rows, getattr(model, query)())
