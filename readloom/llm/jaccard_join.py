"""An exact Jaccard self-join on word n-grams, as a blocked sparse product of the incidence matrix with itself.

The matrix has a row for each distinct text and a column for each shingle; the product holds the overlap of every pair.
Prefix filtering prunes nearly all pairs. A row of n shingles must share at least threshold * n with a match, so two
linked rows share one of their n - ceil(threshold * n) + 1 rarest shingles, their *prefixes* (Bayardo et al., "Scaling
Up All Pairs Similarity Search"). The steps:

1. Deduplicate identical texts.
2. Aggregate shingle frequencies tile by tile. Shingles that occur in only one row cannot contribute to an overlap and
   are dropped, along with the rows whose prefix contains only such shingles.
3. Assign rows with overlapping prefixes to candidate *groups*. In a large group, compute each row's distance from the
   *centre*, the shingles that most of its rows contain. Jaccard distance obeys the triangle inequality, so rows near
   the centre, the *core*, are linked without pairwise comparison. A cluster of near-duplicates thus takes linear time.
4. Split each large group into blocks. Each pair of blocks, unless both belong to the core, is one tile of the product
   and runs in one task, which computes the overlaps and filters out those below the bound for the two set sizes.
5. Emit one edge and one link count per row of a tile rather than all its pairs, then compute connected components.

Shingles are compared by 64-bit hashes. Compute cost grows with a group's row count times the number of its rows outside
the core; memory use and output size do not.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.llm.arrays import (
    as_binaries,
    as_bytes,
    as_lists,
    list_offsets,
    mix64,
    offsets_of,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from readloom.llm.documents import (
    salted_join,
    deduplicate_by_id,
    select_texts,
    exclude_documents,
)
from readloom.llm.words import WHITESPACE_TABLE, Words
from readloom.operators.components import connected_components
from readloom.operators.skew import (
    ROWS_PER_SLICE,
    salted_lookup,
    repartition_for_compute,
)
from readloom.storage import (
    materialize,
    materialize_with_metric,
    materialize_and_clean_up,
)

ROWS_PER_BLOCK = 1024
BYTES_PER_BLOCK = 4 << 20
_PANEL = 1024
# Use dense multiplication once a column contributes to this fraction of a tile's cells.
_DENSE_FRACTION = 1 / 1024
# Rows this close to a core's boundary fall back to the matrix product, which compares exact integers.
_ROUNDING_TOLERANCE = 1e-9
_WEIGHT = "count(*) AS weight"

# A binary matrix in CSR format: (column indices, row offsets).
Sparse = tuple[np.ndarray, np.ndarray]


def _build_incidence_matrix(block: pa.Table, n: int) -> Sparse:
    """Return each text's distinct shingle hashes. A non-empty text under ``n`` words is zero-padded to one shingle."""
    words = Words(block["text"], WHITESPACE_TABLE)
    word_counts = words.counts
    starts = offsets_of(word_counts + n - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()
    sizes = np.maximum(word_counts - n + 1, word_counts > 0)
    positions = concat_ranges(starts[:-1], sizes)
    offsets = offsets_of(sizes)
    shingles = np.zeros(len(positions), np.uint64)
    for shift in range(n):
        shingles = mix64(shingles + padded[shift:][positions])
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], offsets_of(is_first)[offsets]


def _count_shingle_frequencies(blocks: DataFrame, n: int, count: int) -> DataFrame:
    """Return (block, stripe, frequencies): the log-scaled document frequency of each tile's shingles, 0 if unique.

    A tile is one block of rows restricted to one stripe of columns. Pre-aggregating per tile avoids hot keys.
    Truncated keys and rounded counts can only overestimate a frequency, equally for all rows, so no link is missed.
    """

    def count_per_tile(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            _build_incidence_matrix(block, n)[0], return_counts=True
        )
        stripes = ((shingles >> 32) * count >> 32).astype(np.int64)
        offsets = run_offsets(stripes)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "stripe": stripes[offsets[:-1]],
                "keys": as_binaries(shingles.astype(np.uint32), offsets),
                "sums": as_binaries(np.minimum(counts, 255).astype(np.uint8), offsets),
            }
        )

    def merge_counts(stripe: pa.Table) -> pa.Table:
        counts, offsets = as_bytes(stripe["sums"])
        columns = np.unique(
            as_bytes(stripe["keys"])[0].view(np.uint32), return_inverse=True
        )[1]
        frequencies = np.ceil(4 * np.log2(np.bincount(columns, counts))).astype(
            np.uint8
        )[columns]
        return stripe.select(["block", "stripe"]).append_column(
            "frequencies", as_binaries(frequencies, offsets)
        )

    tiles = blocks.groupBy("block").applyInArrow(
        count_per_tile, "block bigint, stripe bigint, keys binary, sums binary"
    )
    return tiles.groupBy("stripe").applyInArrow(
        merge_counts, "block bigint, stripe bigint, frequencies binary"
    )


def _build_matrix_rows(
    docs: DataFrame, n: int, threshold: Fraction, count: int
) -> DataFrame:
    """Return (doc_id, size, prefix, shingles), dropping unique shingles, or all of them if that empties the prefix."""

    def prune_rows(block: pa.Table, tiles: pa.Table) -> pa.Table:
        shingles, offsets = _build_incidence_matrix(block, n)
        sizes = np.diff(offsets)
        frequencies = as_bytes(tiles.sort_by("stripe")["frequencies"])[0][
            np.unique(shingles, return_inverse=True)[1]
        ]
        shared_counts = np.diff(offsets_of(frequencies > 0)[offsets])
        min_overlap = np.maximum(
            -(-sizes * threshold.numerator // threshold.denominator), 1
        )
        prefix_sizes = np.maximum(shared_counts - min_overlap + 1, 0)
        rows = segment_ids(sizes)
        selected = np.flatnonzero((frequencies > 0) & (prefix_sizes > 0)[rows])
        rarest_first = shingles[
            selected[
                np.argsort(rows[selected] * 256 + frequencies[selected], kind="stable")
            ]
        ]
        selected_offsets = offsets_of(shared_counts * (prefix_sizes > 0))
        prefixes = rarest_first[
            concat_ranges(selected_offsets[:-1], prefix_sizes)
        ].view(np.int64)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "size": sizes,
                "prefix": as_lists(prefixes, offsets_of(prefix_sizes)),
                "shingles": as_binaries(rarest_first, selected_offsets),
            }
        )

    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(count)))
    cogrouped = blocks.groupBy("block").cogroup(
        _count_shingle_frequencies(blocks, n, count).groupBy("block")
    )
    return cogrouped.applyInArrow(
        prune_rows, "doc_id bigint, size bigint, prefix array<bigint>, shingles binary"
    )


def _assign_candidate_groups(rows: DataFrame) -> DataFrame:
    """Return (doc_id, groups) such that rows with overlapping prefixes share at least one group.

    Rows that share a prefix shingle are grouped under their minimum doc_id. A second pass merges the groups the same
    way, so a cluster of near-duplicates ends up with a few groups instead of one per shared edit.
    """

    def propagate_min_label(members: DataFrame) -> DataFrame:
        key_stats = members.groupBy("key").agg(
            F.min("label").alias("smallest"), F.count("*").alias("weight")
        )
        joined = salted_join(
            members.drop("label"), key_stats.filter("weight > 1"), "key"
        )
        return joined.groupBy("doc_id").agg(F.collect_set("smallest").alias("groups"))

    by_shingle = materialize(
        propagate_min_label(
            rows.selectExpr("doc_id", "doc_id AS label", "explode(prefix) AS key")
        ),
        "groups",
    )
    return propagate_min_label(
        by_shingle.selectExpr(
            "doc_id", "array_min(groups) AS label", "explode(groups) AS key"
        )
    )


def _block_bytes_used(rows_per_block: int) -> Column:
    """Sum row sizes in bytes, clamping each between ``1 / rows_per_block`` of a block and a full block."""
    return F.expr(
        f"sum(least(greatest(8 * size, {BYTES_PER_BLOCK // rows_per_block}), {BYTES_PER_BLOCK})) AS room"
    )


def _distances_from_centres(members: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Return (doc_id, group, copies, distance) for the groups in ``group_stats`` (group, weight, first_id, blocks).

    Each centre is estimated from one block. Any set would give valid bounds; a representative one gives the tightest.
    """

    def compute_centre(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            as_bytes(block["shingles"])[0].view(np.uint64), return_counts=True
        )
        centre = shingles[2 * counts > len(block)]
        return block.select(["group", "weight"])[:1].append_column(
            "centre", pa.array([centre.tobytes()])
        )

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["group"].to_numpy()
            order = np.argsort(groups)
            distances = np.empty(len(batch))
            for rows in np.split(order, run_offsets(groups[order])[1:])[:-1]:
                centre = np.frombuffer(batch["centre"][rows[0]].as_py(), np.uint64)
                data, offsets = as_bytes(batch["shingles"].take(rows))
                overlaps = np.diff(
                    offsets_of(pc.is_in(data.view(np.uint64), pa.array(centre)))[
                        offsets // 8
                    ]
                )
                distances[rows] = 1 - overlaps / (
                    batch["size"].to_numpy()[rows] + len(centre) - overlaps
                )
            yield batch.select(["doc_id", "group", "copies"]).append_column(
                "distance", pa.array(distances)
            )

    in_first_block = "pmod(xxhash64(doc_id), blocks) = pmod(xxhash64(first_id), blocks)"
    first_blocks = (
        salted_join(members, group_stats, "group")
        .filter(in_first_block)
        .groupBy("group")
    )
    centres = first_blocks.applyInArrow(
        compute_centre, "group bigint, weight bigint, centre binary"
    )
    with_centres = salted_join(members, centres, "group")
    return with_centres.mapInArrow(
        compute_distances, "doc_id bigint, group bigint, copies bigint, distance double"
    )


def _find_cores(
    rows: DataFrame, threshold: Fraction, rows_per_block: int, count_links: bool
) -> DataFrame:
    """Return (doc_id, core, links) for rows in the core of their first group. A core's id is its minimum doc_id.

    Two rows are linked if their distances from the centre sum to at most 1 - threshold. With ``count_links``, the core
    radius is half that, so all its rows are pairwise linked. Otherwise they only need to be linked to the row nearest
    the centre, and ``links`` just counts the other members of the core.
    """
    members = rows.selectExpr("* EXCEPT (groups)", "array_min(groups) AS group")
    group_stats = members.groupBy("group").agg(
        _block_bytes_used(rows_per_block),
        F.min("doc_id").alias("first_id"),
        F.expr(_WEIGHT),
    )
    group_stats = group_stats.withColumn(
        "blocks", F.ceil(F.col("room") / BYTES_PER_BLOCK)
    ).filter("blocks > 1")
    if group_stats.isEmpty():
        return rows.selectExpr("doc_id", "doc_id AS core", "0L AS links").limit(0)
    distances = materialize(_distances_from_centres(members, group_stats), "distances")
    if count_links:
        distances = distances.withColumn("to_partner", F.col("distance"))
    else:
        min_distances = distances.groupBy("group").agg(
            F.min("distance").alias("to_partner"), F.expr(_WEIGHT)
        )
        distances = salted_join(distances, min_distances, "group").drop("weight")
    in_core = distances.filter(
        F.expr("distance + to_partner") < float(1 - threshold) - _ROUNDING_TOLERANCE
    )
    cores = in_core.groupBy("group").agg(
        F.min("doc_id").alias("core"), F.sum("copies").alias("total"), F.expr(_WEIGHT)
    )
    in_core = salted_join(in_core, cores, "group").selectExpr(
        "doc_id", "core", "total - copies AS links"
    )
    return materialize(in_core, "cores")


def _count_overlaps(left: Sparse, right: Sparse) -> np.ndarray:
    """Compute ``left @ right.T``, the number of columns shared by each pair of rows."""
    height = len(left[1]) - 1
    width = len(right[1]) - 1
    keys, columns = np.unique(np.concatenate([left[0], right[0]]), return_inverse=True)
    left_columns, right_columns = np.split(columns, [len(left[0])])
    left_rows = segment_ids(np.diff(left[1]))[np.argsort(left_columns)]
    right_rows = segment_ids(np.diff(right[1]))[np.argsort(right_columns)]
    left_nnz, right_nnz = (
        np.bincount(side, minlength=len(keys)) for side in (left_columns, right_columns)
    )
    left_starts = offsets_of(left_nnz)
    right_starts = offsets_of(right_nnz)
    pair_counts = left_nnz * right_nnz

    product = np.zeros((height, width), np.int64)
    by_density = np.argsort(pair_counts)[np.count_nonzero(pair_counts == 0) :]
    for panel in np.split(by_density, range(_PANEL, len(by_density), _PANEL)):
        rows = left_rows[concat_ranges(left_starts[panel], left_nnz[panel])]
        column = segment_ids(left_nnz[panel])
        if pair_counts[panel].sum() > _DENSE_FRACTION * product.size * len(panel):
            lhs = np.zeros((height, len(panel)), np.float32)
            rhs = np.zeros((len(panel), width), np.float32)
            lhs[rows, column] = 1
            rhs[
                segment_ids(right_nnz[panel]),
                right_rows[concat_ranges(right_starts[panel], right_nnz[panel])],
            ] = 1
            product += (lhs @ rhs).astype(np.int64)
        else:
            fanout = right_nnz[panel[column]]
            cells = (
                np.repeat(rows, fanout) * width
                + right_rows[concat_ranges(right_starts[panel[column]], fanout)]
            )
            np.add.at(product.reshape(-1), cells, 1)
    return product


def _label_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest node in its connected component."""
    roots = np.arange(count)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _multiply_tile(
    key: tuple[pa.Scalar, ...], tile: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return (node, other, links) for the linked rows of a tile.

    Each pair is counted once: in the core if both rows share one, and otherwise in the first group containing both.
    """
    group, low, high = (part.as_py() for part in key)
    tile = tile.sort_by("doc_id")
    ids, sizes, copies, cores = (
        tile[name].to_numpy() for name in ("doc_id", "size", "copies", "core")
    )
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )

    def get_shingles(rows: np.ndarray) -> Sparse:
        data, offsets = as_bytes(tile["shingles"].take(rows))
        return data.view(np.uint64), offsets // 8

    def get_prior_groups(rows: np.ndarray) -> Sparse:
        group_lists = tile["groups"].take(rows).combine_chunks()
        groups = group_lists.flatten().to_numpy()
        return (
            groups[groups < group],
            offsets_of(groups < group)[list_offsets(group_lists)],
        )

    overlaps = _count_overlaps(get_shingles(left), get_shingles(right))
    numer = threshold.numerator
    denom = threshold.denominator
    is_link = overlaps * (denom + numer) >= numer * (sizes[left, None] + sizes[right])
    is_link &= (cores[left, None] != cores[right]) & (
        _count_overlaps(get_prior_groups(left), get_prior_groups(right)) == 0
    )
    src, dst = np.nonzero(np.triu(is_link, 1) if low == high else is_link)
    src, dst = left[src], right[dst]
    link_counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    roots = _label_components(len(ids), src, dst)
    return pa.table(
        {"node": ids, "other": ids[roots], "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _tiles(rows: DataFrame, rows_per_block: int) -> DataFrame:
    """Replicate each row (doc_id, size, copies, shingles, groups, core) to every tile (group, low, high) it is in.

    If a group's largest core exceeds one block, it gets dedicated trailing blocks, paired only with the ``outer`` ones.
    """
    members = rows.selectExpr("*", "explode(groups) AS group")
    largest_core = F.expr(
        f"max(struct(room, core)) FILTER (WHERE room > {BYTES_PER_BLOCK}) AS largest"
    )
    group_stats = (
        members.groupBy("group", "core")
        .agg(_block_bytes_used(rows_per_block), F.expr(_WEIGHT))
        .groupBy("group")
        .agg(largest_core, F.sum("room").alias("room"), F.sum("weight").alias("weight"))
        .selectExpr(
            "group",
            "weight",
            "largest.core AS inner_core",
            f"ceil(coalesce(largest.room, 0) / {BYTES_PER_BLOCK}) AS inner",
            f"ceil((room - coalesce(largest.room, 0)) / {BYTES_PER_BLOCK}) AS outer",
        )
    )
    block_expr = "if(core = inner_core, outer + pmod(xxhash64(doc_id), inner), pmod(xxhash64(doc_id), outer))"
    paired_blocks_expr = "sequence(0, if(core = inner_core, outer, outer + inner) - 1)"
    return (
        salted_join(members, group_stats.filter("outer > 0"), "group")
        .selectExpr(
            *members.columns,
            f"{block_expr} AS block",
            f"explode({paired_blocks_expr}) AS partner",
        )
        .selectExpr(
            "* EXCEPT (partner)",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )


def _build_edges(
    rows: DataFrame, threshold: Fraction, rows_per_block: int, count_links: bool
) -> DataFrame:
    """Return (node, other, links): edges spanning the similarity graph's components, with partial link counts."""
    cores = _find_cores(rows, threshold, rows_per_block, count_links)
    rows = rows.join(cores.drop("links"), "doc_id", "left").withColumn(
        "core", F.coalesce("core", "doc_id")
    )
    return (
        repartition_for_compute(_tiles(rows, rows_per_block), "group", "low", "high")
        .groupBy("group", "low", "high")
        .applyInArrow(
            lambda key, tile: _multiply_tile(key, tile, threshold),
            "node bigint, other bigint, links bigint",
        )
        .union(cores)
    )


def _compute_classes(
    docs: DataFrame, n: int, threshold: Fraction, rows_per_block: int, count_links: bool
) -> DataFrame:
    digests = docs.selectExpr(
        "doc_id", "unhex(sha2(text, 256)) AS digest", "octet_length(text) + 16 AS bytes"
    )
    digests, total_bytes = materialize_with_metric(digests, "digests", F.sum("bytes"))
    canonical_ids = digests.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("weight")
    )
    members = salted_join(digests, canonical_ids, "digest").selectExpr(
        "doc_id", "node", "weight AS copies"
    )
    members = materialize(members, "members")

    num_blocks = max(
        total_bytes // BYTES_PER_BLOCK + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    rows = materialize(
        _build_matrix_rows(
            exclude_documents(docs, members.filter("doc_id != node")),
            n,
            threshold,
            num_blocks,
        ),
        "matrix",
    )
    grouped = (
        _assign_candidate_groups(rows)
        .join(rows.filter("length(shingles) > 0"), "doc_id")
        .join(members, "doc_id")
    )
    grouped = materialize(
        grouped.select("doc_id", "size", "copies", "shingles", "groups"), "grouped"
    )
    edges = materialize(
        _build_edges(grouped, threshold, rows_per_block, count_links), "edges"
    )

    nodes = (
        rows.selectExpr("doc_id AS node", "size")
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(edges), "node", "left")
    )
    hot_keys = members.filter(
        f"doc_id = node AND copies > {ROWS_PER_SLICE}"
    ).selectExpr("node", "copies AS weight")
    clusters = salted_lookup(members, nodes, hot_keys, "doc_id").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size = 0, doc_id, coalesce(component, node)) AS component_id",
        "if(size = 0, 0, coalesce(links, 0) + copies - 1) AS n_links",
    )
    return clusters if count_links else clusters.drop("n_links")


def jaccard_classes(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    rows_per_block: int = ROWS_PER_BLOCK,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by Jaccard similarity and return (doc_id, n_shingles, component_id, n_links) for each.

    A document's shingles are its distinct word n-grams, after splitting on whitespace and lowercasing ASCII letters; a
    text under ``n`` words is one shingle. Two documents are linked if their Jaccard similarity is at least
    ``threshold``, compared in integer arithmetic. ``component_id`` is the minimum id in the connected component, and
    ``n_links`` counts the linked documents, including exact duplicates. ``rows_per_block`` bounds task memory and does
    not affect the result. Disabling ``count_links`` gives the same clusters without ``n_links``, which is much cheaper
    for loosely connected clusters.

    A text that is null or has no words has no links, and empty input gives empty output. Other columns are ignored;
    null and duplicate ids are handled by ``deduplicate_by_id``.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be at least 1, and threshold above 0 and at most 1")
    spark = docs.sparkSession
    texts = select_texts(deduplicate_by_id(docs))
    ratio = Fraction(threshold).limit_denominator(10**6)
    return materialize_and_clean_up(
        spark,
        lambda: _compute_classes(texts, n, ratio, rows_per_block, count_links),
        "classes",
    )
