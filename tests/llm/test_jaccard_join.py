import random

import pytest
from pyspark.sql import functions as F

from readloom.llm import jaccard_join
from readloom.llm.jaccard_join import jaccard_classes
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    apply_random_edits,
    random_prose,
)


def classes(spark, rows, *args, **options):
    rows_by_id = index_by_doc_id(
        jaccard_classes(documents(spark, rows), *args, **options)
    )
    return {doc_id: tuple(row[1:]) for doc_id, row in rows_by_id.items()}


@pytest.mark.parametrize(
    "n, threshold, rows_per_block", [(4, 0.85, 1024), (5, 0.8, 16), (1, 0.5, 40)]
)
def test_matches_brute_force_on_duplicates_chains_boilerplate_and_edge_cases(
    spark, n, threshold, rows_per_block
):
    rng = random.Random(n)
    frequent_text = random_prose(rng, 120)
    boilerplate = random_prose(rng, 80)
    long_text = random_prose(rng, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[frequent_text] * 50,
        frequent_text.upper(),
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    texts += [
        apply_random_edits(rng, frequent_text, rng.randint(1, 4)) for _ in range(90)
    ]
    texts += [
        f"{boilerplate} {random_prose(rng, rng.randint(1, 30))}" for _ in range(40)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(40)]
    texts.append(random_prose(rng, 100))
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    corpus = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = brute_force.cluster_by_jaccard(corpus, n, threshold)
    assert classes(spark, corpus.items(), n, threshold, rows_per_block) == expected


@pytest.mark.parametrize("count_links", [True, False])
def test_matches_brute_force_on_clusters_with_core_border_and_bridge_documents(
    spark, configure, count_links
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(7)
    base_text = random_prose(rng, 300)
    templates = [
        base_text,
        apply_random_edits(rng, base_text, 7),
        random_prose(rng, 200),
    ]
    texts = [
        apply_random_edits(
            rng, rng.choice(templates), rng.choice([1, 1, 1, 2, 2, 3, 4, 6, 9])
        )
        for _ in range(300)
    ]
    texts += rng.choices(texts, k=40)
    corpus = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = {
        doc_id: row[: 2 + count_links]
        for doc_id, row in brute_force.cluster_by_jaccard(corpus, 5, 0.8).items()
    }
    assert (
        classes(spark, corpus.items(), rows_per_block=16, count_links=count_links)
        == expected
    )


def test_large_near_duplicate_cluster_has_linear_cost(spark, monkeypatch):
    original_tiles = jaccard_join._tiles
    tile_row_counts = []

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    template = F.when(
        F.expr("id % 3 = 1"), F.lit(random_prose(random.Random(3), 100))
    ).otherwise("text")
    docs_df = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", template, "id").alias("text")
    )
    counts_df = (
        jaccard_classes(docs_df)
        .groupBy(F.expr("if(component_id = 1, -1, component_id - doc_id)"), "n_links")
        .count()
    )
    assert sorted(counts_df.collect()) == [(-1, 19_999, 20_000), (0, 0, 40_000)]
    assert tile_row_counts[0] <= 20_000


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    rows = [
        (1, make_text("a", 23)),
        (2, make_text("a", 20)),
        (2, make_text("a", 20)),
        (3, make_text("b", 23)),
        (4, make_text("b", 19)),
    ]
    expected = {1: (20, 1, 1), 2: (17, 1, 1), 3: (20, 3, 0), 4: (16, 4, 0)}
    assert classes(spark, [*rows, (None, make_text("b", 21))], 4, 0.85) == expected


def test_handles_large_exact_duplicate_cluster(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = spark.range(90_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'the same', 'text ' || id) AS text"
    )
    counts_df = (
        jaccard_classes(docs_df)
        .groupBy(F.expr("if(component_id = 1, -1, component_id - doc_id)"), "n_links")
        .count()
    )
    assert sorted(counts_df.collect()) == [(-1, 29_999, 30_000), (0, 0, 60_000)]


@pytest.mark.parametrize(
    "rows, expected", [([], {}), ([None, ""], {0: (0, 0, 0), 1: (0, 1, 0)})]
)
def test_handles_empty_input_and_null_or_empty_texts(spark, rows, expected):
    assert classes(spark, rows) == expected
