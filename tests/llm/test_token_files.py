import os
import random
from itertools import accumulate

import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from readloom.llm.token_files import read_token_files, write_token_files
from readloom.llm.workers import tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_prose


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_in_document_order(spark, configure, tmp_path, vocabulary):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    fragments = [
        " ",
        "\n",
        "\x1c",
        "\x85",
        "́",
        "'s",
        "'",
        "Σ",
        "A",
        "1",
        ".",
        "<|endoftext|>",
        "　",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(rng, 100_000),
        *("".join(rng.choices(fragments, k=30)) for _ in range(200)),
    ]
    corpus = dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    rows = [*corpus.items(), next(iter(corpus.items())), (None, "no id")]
    write_token_files(
        documents(spark, rows), str(tmp_path), tokenizer_file(vocabulary), end_id=1
    )

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{vocabulary}")
    ids = [
        [*tokenizer.encode(corpus[doc_id] or "", add_special_tokens=False).ids, 1]
        for doc_id in sorted(corpus)
    ]
    expected = list(
        zip(sorted(corpus), accumulate(map(len, ids), initial=0), map(len, ids), ids)
    )
    assert (
        read_token_files(spark, str(tmp_path)).orderBy("doc_id").collect() == expected
    )
    files = sorted((tmp_path / "ids").glob("*.orc"))
    assert len(files) > 1
    assert [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ] == sorted(corpus)


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, configure, tmp_path
):
    docs = spark.range(0, 40_000, 2, 1).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    configure(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    )
    write_token_files(
        docs,
        str(tmp_path),
        tokenizer_file("word_bpe_49k.json"),
        1,
        1 << 16,
        rows_per_index_entry=1000,
    )
    (file,) = (tmp_path / "ids").glob("*.orc")
    assert orc.ORCFile(file).nstripes > 3 and orc.ORCFile(file).row_index_stride == 1000

    def count_scanned_rows(condition):
        df = read_token_files(spark, str(tmp_path)).filter(condition)
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
            .apply("numOutputRows")
            .value()
        )

    assert 0 < count_scanned_rows("doc_id = 20000") <= 1000
    # Odd IDs are absent but fall within a row group's min/max range, so only the Bloom filter can skip that group.
    assert count_scanned_rows("doc_id = 20001") == 0
    configure({"spark.sql.files.maxPartitionBytes": str(file.stat().st_size // 3)})
    partition_ids = (
        read_token_files(spark, str(tmp_path))
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partition_ids.count() >= 3


def test_empty_input_overwrites_existing_files(spark, tmp_path):
    path = str(tmp_path / "corpus")
    vocabulary = tokenizer_file("word_bpe_49k.json")
    for texts in (["a"], []):
        write_token_files(documents(spark, texts), path, vocabulary, end_id=1)
        assert read_token_files(spark, path).count() == len(texts)
