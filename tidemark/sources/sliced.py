"""A custom parallel source: n readers, each yielding its own slice of a click log.

Registered as the Python data source ``click_slices``.  The planner gets n
input partitions and Spark runs one task per partition; reader r yields the
rows whose ``seq mod n = r`` (copies included) and tags them with ``slice = r``.
The same source serves a stream: a micro-batch covers the files that appeared
since the last one.  The offset is the list of names seen, so a restarted query
reads each file once, whatever the order in which names sort.

Options: ``path`` (a Parquet file or a folder of them, as a local path or a URI
that Arrow can open) and ``slices`` (n).
"""

from __future__ import annotations

import os

from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)
from pyspark.sql.types import IntegerType, StructField, StructType

from tidemark.sources.tables import CLICK_EVENTS

SLICED_SCHEMA = StructType(list(CLICK_EVENTS.fields) + [StructField("slice", IntegerType())])


class SlicePartition(InputPartition):
    def __init__(self, index: int, files: list[str]):
        super().__init__(index)
        self.files = files


def _storage(path: str):
    """The file system of a local path or URI, and the path in it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path if "://" in path else os.path.abspath(path))


def _list_files(path: str) -> list[str]:
    from pyarrow.fs import FileSelector

    store, root = _storage(path)
    if store.get_file_info(root).is_file:
        return [root]
    return sorted(f.path for f in store.get_file_info(FileSelector(root))
                  if f.is_file and f.base_name.endswith(".parquet") and not f.base_name.startswith((".", "_")))


def _read_slice(path: str, files: list[str], index: int, slices: int):
    """Arrow batches of the rows of ``files`` whose seq falls in slice ``index``."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.parquet as pq

    store, _ = _storage(path)
    names = [f.name for f in CLICK_EVENTS.fields]
    for file in files:
        pf = pq.ParquetFile(file, filesystem=store)
        for batch in pf.iter_batches(batch_size=65_536, columns=names):
            seq = batch.column("seq").to_numpy(zero_copy_only=False)
            part = batch.filter(pa.array(np.mod(seq, slices) == index))
            if part.num_rows:
                ts = part.column("ingest_ts")
                if pa.types.is_timestamp(ts.type) and ts.type.tz is None:
                    part = part.set_column(1, "ingest_ts", ts.cast(pa.timestamp("us", tz="UTC")))
                yield pa.RecordBatch.from_arrays(
                    list(part.columns) + [pa.array([index] * part.num_rows, pa.int32())],
                    names=names + ["slice"])


class _BatchReader(DataSourceReader):
    def __init__(self, path: str, slices: int):
        self.path, self.slices = path, slices

    def partitions(self):
        files = _list_files(self.path)
        return [SlicePartition(r, files) for r in range(self.slices)]

    def read(self, partition: SlicePartition):
        yield from _read_slice(self.path, partition.files, partition.value, self.slices)


class _StreamReader(DataSourceStreamReader):
    """Offsets name the log files seen so far."""

    def __init__(self, path: str, slices: int):
        self.path, self.slices = path, slices

    def initialOffset(self):
        return {"files": []}

    def latestOffset(self):
        return {"files": _list_files(self.path)}

    def partitions(self, start, end):
        files = sorted(set(end["files"]).difference(start["files"]))
        return [SlicePartition(r, files) for r in range(self.slices)]

    def read(self, partition: SlicePartition):
        yield from _read_slice(self.path, partition.files, partition.value, self.slices)

    def commit(self, end):
        pass


class ClickSliceSource(DataSource):
    @classmethod
    def name(cls):
        return "click_slices"

    def schema(self):
        return SLICED_SCHEMA

    def _args(self):
        return self.options["path"], int(self.options.get("slices", 8))

    def reader(self, schema):
        return _BatchReader(*self._args())

    def streamReader(self, schema):
        return _StreamReader(*self._args())


def register(spark) -> None:
    spark.dataSource.register(ClickSliceSource)
