"""Duplicate marking tests with hand-computed expected results."""

from readloom.operators import duplicates
from readloom.operators.optical import find_optical_clusters
from readloom.operators.skew import split_by_ids
from readloom.plans.read_store import merge_read_batch, open_read_store
from tests.builders import make_df, read, make_reads_df
from tests.compare import assert_same_rows, collect_rows
from tests.plans import find_plan_nodes, recorded_plans

LOW_QUAL = "5" * 10


def pair(name, left_start, right_start, **fields):
    return [
        read(left_start, read_name=name, flags=99, **fields),
        read(right_start, read_name=name, flags=147, **fields),
    ]


def get_duplicate_ids(reads):
    return sorted(
        aln_id
        for aln_id, flags in collect_rows(reads.select("aln_id", "flags"))
        if flags & 1024
    )


def test_mark_duplicates_prefers_higher_quality_and_paired_reads(spark):
    reads = [
        *pair("worse", 100, 300, qual=LOW_QUAL),
        *pair("best", 100, 300),
        *pair("equal but later", 100, 300),
        *pair("other library", 100, 300, library=None),
        *pair("other mate", 100, 301),
        read(105, "2H3S90M", read_name="single on a pair's end"),
        read(500, flags=1024),
        read(500, qual=LOW_QUAL),
        read(491, flags=16),
        read(500, flags=256),
        read(500, cigar="*"),
    ]
    assert get_duplicate_ids(
        duplicates.mark_duplicates(make_reads_df(spark, reads))
    ) == [1, 2, 5, 6, 11, 13]


def test_incremental_merge_sets_and_clears_duplicate_flags_idempotently(
    spark, tmp_path
):
    orphan, late_mate = pair("split", 700, 900, qual=LOW_QUAL)
    first_batch = [*pair("early", 100, 300, qual=LOW_QUAL), orphan, read(700)]
    reads = make_reads_df(spark, [*first_batch, *pair("better", 100, 300), late_mate])
    store = open_read_store(spark, str(tmp_path))

    merge_read_batch(store, reads.filter("aln_id <= 4"))
    assert get_duplicate_ids(store.read()) == [3]

    # Simulate partial output from a merge interrupted mid-write.
    (tmp_path / "batch=1").mkdir()
    (tmp_path / "batch=1" / "part-0.parquet").write_text("half a file")
    for _ in range(2):
        merge_read_batch(store, reads.filter("aln_id > 4"))
        assert get_duplicate_ids(store.read()) == [1, 2, 4]
    assert store.read().count() == 7


def test_merge_writes_full_records_once_and_shuffles_only_candidates(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    reads = make_reads_df(
        spark,
        [
            *pair("early", 100, 300, qual=LOW_QUAL),
            read(700),
            *pair("better", 100, 300),
            read(700),
        ],
    )
    store = open_read_store(spark, str(tmp_path))
    for batch_filter in ("aln_id <= 3", "aln_id > 3"):
        with recorded_plans(spark) as plans:
            merge_read_batch(store, reads.filter(batch_filter))
        assert len(find_plan_nodes(plans, "WriteFiles", r"\bseq#")) == 1
        assert all(
            find_plan_nodes([plan], "BroadcastExchange", "_bits")
            for plan in plans
            if find_plan_nodes([plan], "Exchange", "seq#")
        )
    assert get_duplicate_ids(store.read()) == [1, 2, 6]
    assert_same_rows(store.changes(1).select("aln_id"), [(1,), (2,), (4,), (5,), (6,)])


def test_split_by_ids_preserves_rows_with_boundary_ids(spark):
    selected_ids = [(-(2**63),), (-1,), (63,), (2**63 - 1,)]
    other_ids = [(-2,), (0,), (62,), (64,)]
    df = make_df(spark, "id long", selected_ids + other_ids)
    candidates_df, remaining_df = split_by_ids(
        df, make_df(spark, "id long", selected_ids * 2), "id"
    )
    assert_same_rows(candidates_df, selected_ids)
    assert_same_rows(remaining_df, other_ids)


def test_optical_clustering_is_transitive(spark):
    locations = ["7:0:0", "7:100:100", "7:200:0", "7:301:0", "7:301:101", "8:0:0"]
    reads = make_reads_df(
        spark,
        [row for location in locations for row in pair(f"FC:1:{location}", 100, 300)],
    )
    clusters = find_optical_clusters(
        duplicates.build_paired_templates(duplicates.with_duplicate_keys(reads))
    )
    assert_same_rows(clusters, [(1, 1, 3), (3, 1, 3), (5, 1, 3)])
