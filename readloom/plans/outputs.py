"""Output path validation and quarantine handling shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from readloom.sinks.tables import write_table
from readloom.sources.inputs import union_all
from readloom.sources.lines import Paths, split_paths
from readloom.storage import hadoop_path


def validate_output_paths(
    spark: SparkSession,
    output_paths: Iterable[str | None],
    protected_paths: Iterable[Paths | None],
) -> None:
    """Fail fast if overwriting an output directory would delete a protected path or the checkpoint directory."""

    def qualify_path(path: str) -> str:
        fs, location = hadoop_path(spark, path)
        return fs.makeQualified(location).toString().rstrip("/") + "/"

    protected_paths = [*protected_paths, spark.conf.get("spark.checkpoint.dir", None)]
    protected_uris = [
        qualify_path(path)
        for paths in protected_paths
        if paths
        for path in split_paths(paths)
    ]
    for output_path in filter(None, output_paths):
        if conflict := next(
            (
                path
                for path in protected_uris
                if path.startswith(qualify_path(output_path))
            ),
            None,
        ):
            raise ValueError(
                f"the output folder {output_path} would be replaced, but it holds {conflict.rstrip('/')}"
            )


def quarantine(
    rejects: Iterable[DataFrame | None],
    output_path: str,
    quarantine_path: str | None = None,
) -> None:
    """Write rejected input records to quarantine. The default directory is hidden from readers of the output."""
    if reject_dfs := [df for df in rejects if df is not None]:
        write_table(
            union_all(reject_dfs),
            quarantine_path or f"{output_path}/_quarantine/rejects",
        )
