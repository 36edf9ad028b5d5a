"""Detect optical duplicates: duplicate read pairs that are close together on the flow cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.operators.components import connected_components
from readloom.operators.duplicates import PAIR_ENDS
from readloom.operators.skew import lookup
from readloom.storage import materialize

DEFAULT_PIXEL_DISTANCE = 100

# Read names of the form flowcell:lane:tile:x:y.
_READ_NAME_LOCATION_PATTERN = r"\A(?:[^:]*+:){3}[0-9]{1,9}:[0-9]{1,9}\z"
_CELL_KEY = ["cell_x", "cell_y", "surface"]


def find_optical_clusters(
    pairs: DataFrame, max_distance: int = DEFAULT_PIXEL_DISTANCE
) -> DataFrame:
    """Return (template_id, cluster_id, cluster_size) for pairs with a duplicate within ``max_distance`` in x and y.

    Clustering is transitive. To avoid pairwise comparisons, each tile is divided into square grid cells small enough
    that all pairs in a cell are connected. Only adjacent cells are compared, using their y range at each x.
    """
    locations = materialize(
        _filter_shared_surfaces(
            materialize(_parse_flow_cell_locations(pairs, max_distance + 1), "spots")
        ),
        "shared-spots",
    )
    cells = materialize(_aggregate_grid_cells(locations), "cells")

    components = connected_components(_find_adjacent_cell_edges(cells, max_distance))
    cells = cells.join(components, "node", "left").withColumn(
        "cluster_id", F.coalesce("component", "node")
    )
    cluster_sizes = (
        cells.groupBy("cluster_id")
        .agg(F.sum("spots").alias("cluster_size"))
        .filter("cluster_size > 1")
    )
    clustered_cells = lookup(
        cells.select(*_CELL_KEY, "cluster_id"), cluster_sizes, ["cluster_id"]
    )
    return lookup(locations, clustered_cells, _CELL_KEY).select(
        "template_id", "cluster_id", "cluster_size"
    )


def _parse_flow_cell_locations(pairs: DataFrame, cell_size: int) -> DataFrame:
    """Parse coordinates from read names, keyed by ``surface`` (duplicate set, read group and flow cell tile)."""
    tile_sql = "substring_index(read_name, ':', 3)"
    return pairs.filter(f"read_name RLIKE r'{_READ_NAME_LOCATION_PATTERN}'").selectExpr(
        "template_id",
        f"struct({', '.join(PAIR_ENDS)}, read_group, {tile_sql} AS tile) AS surface",
        "bigint(split_part(read_name, ':', 4)) AS x",
        "bigint(split_part(read_name, ':', 5)) AS y",
        f"x div {cell_size} AS cell_x",
        f"y div {cell_size} AS cell_y",
    )


def _filter_shared_surfaces(locations: DataFrame) -> DataFrame:
    """Keep the few rows whose ``surface`` hash is not unique. Hash collisions only let extra rows through."""
    hashed = locations.withColumn("surface_hash", F.xxhash64("surface"))
    duplicate_hashes = hashed.groupBy("surface_hash").count().filter("count > 1")
    return lookup(hashed, duplicate_hashes, ["surface_hash"], "left_semi").drop(
        "surface_hash"
    )


def _aggregate_grid_cells(locations: DataFrame) -> DataFrame:
    """Return each grid cell's minimum template ID, pair count, and y range for each distinct x."""
    stats_by_x = locations.groupBy(*_CELL_KEY, "x").agg(
        F.expr("min(template_id) AS node"),
        F.expr("count(*) AS spots"),
        F.expr("min(y) AS low"),
        F.expr("max(y) AS high"),
    )
    return stats_by_x.groupBy(*_CELL_KEY).agg(
        F.expr("min(node) AS node"),
        F.expr("sum(spots) AS spots"),
        F.expr("collect_list(struct(x, low, high)) AS outline"),
    )


def _find_adjacent_cell_edges(cells: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (node, other) between adjacent cells that have pairs within ``max_distance`` of each other."""
    neighbours = cells.selectExpr(
        "*", "stack(4, 0, 1, 1, -1, 1, 0, 1, 1) AS (step_x, step_y)"
    ).selectExpr(
        "surface",
        "cell_x + step_x AS cell_x",
        "cell_y + step_y AS cell_y",
        "node AS other",
        "outline AS other_outline",
    )
    return cells.join(neighbours, _CELL_KEY).filter(
        f"""exists(outline, a -> exists(other_outline, b ->
            abs(a.x - b.x) <= {max_distance} AND greatest(a.low - b.high, b.low - a.high) <= {max_distance}))"""
    )
