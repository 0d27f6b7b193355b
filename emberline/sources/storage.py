"""File system and checkpoint helpers for the cluster's shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from emberline.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-[^/]*\.parquet|_SUCCESS|_temporary|_metadata|_common_metadata"
)


class FileEntry(NamedTuple):
    path: str
    size: int


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves the same way on every node."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def files_digest(spark: SparkSession, *paths: str) -> str:
    """Hash the path, length and modification time of every file at or under ``paths``, without reading content."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.selectExpr(
        "concat_ws('-', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def require_absent(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"output folder {path} already exists")


def find(spark: SparkSession, path: str, pattern: str = "") -> list[FileEntry]:
    """List the entries that match the literal ``path`` followed by the glob ``pattern``, sorted by path."""
    file_system, hadoop_path = _get_fs_and_path(
        spark, re.sub(r"([\\*?\[\]{}])", r"\\\1", path) + pattern
    )
    matches = file_system.globStatus(hadoop_path) or []
    return sorted(
        FileEntry(status.getPath().toString(), status.getLen()) for status in matches
    )


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write Spark's standard ``_SUCCESS`` marker, which ``list_complete_folders`` checks for."""
    file_system, marker_path = _get_fs_and_path(spark, f"{folder}/{SUCCESS_MARKER}")
    file_system.create(marker_path).close()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file, which must not already exist."""
    with publishing(spark, path) as staging_path:
        file_system, hadoop_path = _get_fs_and_path(spark, staging_path)
        with closing(file_system.create(hadoop_path)) as stream:
            stream.write(bytearray(text.encode()))


def list_complete_folders(
    spark: SparkSession, parent: str, pattern: str = "*"
) -> list[str]:
    """List the folders in ``parent`` that match ``pattern`` and have a ``_SUCCESS`` marker."""
    return [
        entry.path.rpartition("/")[0]
        for entry in find(spark, parent, f"/{pattern}/{SUCCESS_MARKER}")
    ]


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def require_replaceable(
    spark: SparkSession, output: str, partition_by: str, inputs: Iterable[str]
) -> None:
    """Raise if ``output`` contains one of the ``inputs``, or anything other than previous Parquet output."""
    folder = qualify_path(spark, output).rstrip("/")
    for path in inputs:
        if f"{qualify_path(spark, path)}/".startswith(f"{folder}/"):
            raise ValueError(f"the output {output} would replace the input {path}")
    file_system, hadoop_path = _get_fs_and_path(spark, output)
    for status in (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    ):
        name = status.getPath().toString().removeprefix(f"{folder}/")
        if not (
            name.startswith(f"{partition_by}=") or _SPARK_OUTPUT_PATTERN.fullmatch(name)
        ):
            raise FileExistsError(
                f"the output {output} is no earlier result: it holds {status.getPath().getName()}"
            )


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path and, if the block succeeds, rename it to ``folder``, which must not already exist.

    On file systems with atomic renames, such as HDFS, readers of the parent folder never see partial output.
    """
    staging_path = f"{folder.rpartition('/')[0]}-pending/{unique_name('attempt')}"
    yield staging_path
    require_absent(spark, folder)
    file_system, target_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_get_fs_and_path(spark, staging_path)[1], target_path):
        raise OSError(f"{staging_path} could not be renamed to {folder}")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting it on the context if needed. Only local sessions default to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="emberline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return ``output`` if given, otherwise a unique path under the checkpoint folder."""
    return output or f"{get_checkpoint_folder(spark)}/{unique_name(prefix)}"


def _realias_columns(rows: DataFrame) -> DataFrame:
    """Ensure a checkpoint folder is set, and re-alias the columns to avoid ambiguous self-joins with the source."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.toDF(*rows.columns)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once into a reliable checkpoint, which survives executor loss."""
    return _realias_columns(rows).checkpoint()


def materialize_measuring(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint like ``materialize`` and collect the given numeric aggregates in the same pass.

    The metrics are observed by name rather than with an ``Observation`` object, which in Spark 4.1 leaves
    the session unserializable and breaks every ``pyspark.ml`` model that has a training summary.
    """
    observation_name = unique_name("measures")
    observed_df = _realias_columns(rows).observe(
        observation_name, *(expr.alias(name) for name, expr in metrics.items())
    )
    checkpointed_df = observed_df.checkpoint()
    metrics_row = (
        observed_df._jdf.queryExecution().observedMetrics().apply(observation_name)
    )
    return checkpointed_df, {name: metrics_row.get(i) for i, name in enumerate(metrics)}


def write_parquet(
    rows: DataFrame, path: str, *partition_by: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, so that downstream steps do not recompute it."""
    rows.write.parquet(path, mode=mode, partitionBy=list(partition_by) or None)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df
