"""The ``shapefile`` data source for polygon layers, for ``spark.read``, ``DataFrame.write`` and SQL's ``USING``."""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.sources.files import file_system_of, put_files
from emberline.sources.shapefile import (
    BYTES_PER_TASK,
    layer_columns,
    read_records,
    store_layer,
)
from emberline.sources.storage import SUCCESS_MARKER
from emberline.sources.tables import to_ddl

FORMAT = "shapefile"


def _get_layer_sizes(path: str) -> dict[str, int]:
    """Return sizes by path for the ``.zip`` or ``.shp`` file at ``path``, or for each one in that folder."""
    file_system, fs_path = file_system_of(path)
    if (path_info := file_system.get_file_info(fs_path)).is_file:
        return {path: path_info.size}
    entries = file_system.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    sizes = {
        f"{path}/{info.base_name}": info.size
        for info in entries
        if info.extension.lower() in ("zip", "shp")
    }
    if not sizes:
        raise FileNotFoundError(f"no shapefile at {path}")
    return dict(sorted(sizes.items()))


@dataclass
class _ShapefileReader(DataSourceReader):
    path: str
    columns: dict[str, str]

    def partitions(self) -> Sequence[InputPartition]:
        counts = {
            file: max(1, math.ceil(size / BYTES_PER_TASK))
            for file, size in _get_layer_sizes(self.path).items()
        }
        return [
            InputPartition((file, split, count))
            for file, count in counts.items()
            for split in range(count)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return iter(read_records(self.columns, *partition.value))


@dataclass
class _ShapefileCommitMessage(WriterCommitMessage):
    records: int


@dataclass
class _ShapefileWriter(DataSourceArrowWriter):
    """Writes layers to a hidden staging folder and moves them to the output only after all tasks succeed."""

    folder: str
    schema: StructType
    zipped: bool
    write_id: str

    @property
    def _pending(self) -> str:
        return f"{self.folder}/_pending-{self.write_id}"

    def _store(self, partition_id: int, records: pa.Table) -> None:
        store_layer(
            self._pending,
            f"part-{partition_id:05d}-{self.write_id}",
            records,
            self.zipped,
        )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _ShapefileCommitMessage:
        batches = list(iterator)
        if record_count := sum(batch.num_rows for batch in batches):
            self._store(TaskContext.get().partitionId(), pa.Table.from_batches(batches))
        return _ShapefileCommitMessage(record_count)

    def commit(self, messages: Sequence[_ShapefileCommitMessage]) -> None:
        if not any(message.records for message in messages):
            self._store(0, to_arrow_schema(self.schema).empty_table())
        file_system, staging_path = file_system_of(self._pending)
        for info in file_system.get_file_info(fs.FileSelector(staging_path)):
            if info.base_name.startswith("part-"):
                file_system.move(
                    info.path, f"{staging_path.rpartition('/')[0]}/{info.base_name}"
                )
        file_system.delete_dir(staging_path)
        put_files(self.folder, {SUCCESS_MARKER: b""})


class ShapefileSource(DataSource):
    """Reads a ``.zip``, a ``.shp`` or a folder of them, in parallel record ranges, and writes a layer per partition.

    If no schema is given, it is inferred as the first layer's lowercased attributes plus ``geometry``. Writing
    requires ``append`` mode; the ``zipped`` option writes each layer as a ZIP archive.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    @property
    def _path(self) -> str:
        path = self.options["path"].rstrip("/")
        return path if re.match(r"[\w+.-]+:", path) else f"file:{os.path.abspath(path)}"

    def schema(self) -> str:
        return to_ddl(layer_columns(next(iter(_get_layer_sizes(self._path)))))

    def reader(self, schema: StructType) -> _ShapefileReader:
        return _ShapefileReader(
            self._path, {field.name: field.dataType.simpleString() for field in schema}
        )

    def writer(self, schema: StructType, overwrite: bool) -> _ShapefileWriter:
        if overwrite:
            raise ValueError(
                "shapefiles are never overwritten; write to a new folder with the mode append"
            )
        return _ShapefileWriter(
            self._path,
            schema,
            self.options.get("zipped", "").lower() == "true",
            uuid.uuid4().hex[:12],
        )


def register_shapefile_format(spark: SparkSession) -> None:
    """Register the data source with the session. Non-local paths need a scheme, such as ``hdfs:``."""
    spark.dataSource.register(ShapefileSource)
