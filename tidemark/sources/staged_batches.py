"""Staged sync batches: a folder of files for each, and a stream whose offsets are batch ids.

A file stream takes new files in the order of their modification times, which says
nothing about the order of the batches.  This source reads only the names of the staged
folders: its rows are the ids of the batches after the last one consumed, ascending, and
its checkpoint holds the last id.

Batches are many and small, so what counts is the work per file.  Tasks write and read them
as Arrow tables, which takes well under a millisecond a file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceStreamReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

PREFIX = "batch_id="
#: The offset before any batch.
NONE_YET = -(2**53)
#: Rows handed to Spark at once, unless a file's own groups are smaller.
ROWS_AT_ONCE = 10_000
_COLUMNS = pa.schema(
    [
        ("_table", pa.string()),
        ("_op", pa.string()),
        ("_lsn", pa.int64()),
        ("_commit_ts", pa.timestamp("us", "UTC")),
        ("payload", pa.string()),
    ]
)


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))


def staged_ids(stage_root: str) -> list[int]:
    """Ids of the batches staged under a folder, ascending; none if it does not exist yet."""
    files, path = _storage(stage_root)
    found = files.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(int(f.base_name.removeprefix(PREFIX)) for f in found if f.base_name.startswith(PREFIX))


def staged_files(stage_root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: the files (batch_id, file) of the batches with the given ids."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _storage(stage_root)
        for batch in batches:
            found = [(n, f.path) for n in batch.column("batch_id").to_pylist() for f in files.get_file_info(fs.FileSelector(f"{root}/{PREFIX}{n}"))]
            found = [(n, path) for n, path in found if path.endswith(".parquet")]
            ids, paths = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(paths, pa.string())], ["batch_id", "file"])

    return listed


def staged_rows(stage_root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: the feed rows in the given files (batch_id, file)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _root = _storage(stage_root)
        held, count = [], 0
        for batch in batches:
            for batch_id, path in zip(*(c.to_pylist() for c in batch.columns)):
                with files.open_input_file(path) as source:
                    for part in pq.ParquetFile(source).iter_batches(ROWS_AT_ONCE, columns=_COLUMNS.names):
                        part = pa.Table.from_batches([part]).select(_COLUMNS.names).cast(_COLUMNS)
                        held.append(part.append_column("batch_id", pa.array(np.full(len(part), batch_id, np.int64))))
                        count += len(part)
                        if count >= ROWS_AT_ONCE:
                            yield from pa.concat_tables(held).combine_chunks().to_batches()
                            held, count = [], 0
        if held:
            yield from pa.concat_tables(held).combine_chunks().to_batches()

    return rows


class StagedBatches(DataSource):
    """Staged batches; the option ``path`` names the folder that they are staged in.

    Read as a stream, it gives their ids.  A batch must be staged before any later one, as a
    lower id than the last consumed is taken for consumed.

    Feed rows are written to it in the order of their batches.  The storage must be able to
    move folders.
    """

    @classmethod
    def name(cls) -> str:
        return "staged_batches"

    def schema(self) -> str:
        return "batch_id bigint"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _BatchIds(self.options["path"])

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _StageWriter(self.options["path"])


class _BatchIds(DataSourceStreamReader):
    def __init__(self, path: str):
        self.path = path

    def initialOffset(self) -> dict:
        return {"batch_id": NONE_YET}

    def latestOffset(self) -> dict:
        return {"batch_id": max(staged_ids(self.path), default=NONE_YET)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition([i for i in staged_ids(self.path) if start["batch_id"] < i <= end["batch_id"]])]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield from ((i,) for i in partition.value)


def register(spark: SparkSession) -> None:
    """Make ``staged_batches`` known to a session, whichever thread uses it next.

    Spark looks such sources up in the thread's active session, and a new thread has none
    until it creates a DataFrame.
    """
    spark.dataSource.register(StagedBatches)
    spark.createDataFrame([], "batch_id bigint")


@dataclass
class _Written(WriterCommitMessage):
    """What one task wrote: its own folder, and in it a folder for each of these batches."""

    folder: str
    batch_ids: list[int]


class _StageWriter(DataSourceArrowWriter):
    """Writes batches out of sight; once all tasks are done, they appear in the order of their ids."""

    def __init__(self, path: str):
        self.path = path
        self.run = uuid.uuid4().hex

    def _incoming(self, root: str) -> str:
        return f"{root}/_incoming/{self.run}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        files, root = _storage(self.path)
        name = uuid.uuid4().hex
        folder, batch_ids, out = f"{self._incoming(root)}/{name}", [], None
        try:
            for batch in iterator:
                ids = batch.column("batch_id").to_numpy()
                rows = batch.select(_COLUMNS.names).cast(_COLUMNS)
                edges = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)] if len(ids) else []
                for start, end in zip(edges, edges[1:]):
                    batch_id = int(ids[start])
                    if not batch_ids or batch_ids[-1] != batch_id:
                        if out is not None:
                            out.close()
                        files.create_dir(f"{folder}/{PREFIX}{batch_id}")
                        out = pq.ParquetWriter(f"{folder}/{PREFIX}{batch_id}/{name}.parquet", _COLUMNS, filesystem=files)
                        batch_ids.append(batch_id)
                    out.write_batch(rows.slice(start, end - start))
        finally:
            if out is not None:
                out.close()
        return _Written(folder, batch_ids)

    def commit(self, messages: list[_Written | None]) -> None:
        """Put each batch in its place; an earlier folder of that batch is set aside, whole."""
        files, root = _storage(self.path)
        earlier, written = set(staged_ids(self.path)), {}
        for message in filter(None, messages):
            for batch_id in message.batch_ids:
                written.setdefault(batch_id, []).append(f"{message.folder}/{PREFIX}{batch_id}")
        replaced = f"{root}/_replaced/{self.run}"
        if not earlier.isdisjoint(written):
            files.create_dir(replaced)
        for batch_id in sorted(written):
            whole, *others = written[batch_id]
            for other in others:  # a large batch is written by several tasks
                for file in files.get_file_info(fs.FileSelector(other)):
                    files.move(file.path, f"{whole}/{file.base_name}")
            if batch_id in earlier:
                files.move(f"{root}/{PREFIX}{batch_id}", f"{replaced}/{PREFIX}{batch_id}")
            files.move(whole, f"{root}/{PREFIX}{batch_id}")
        self._clear(files, root)

    def abort(self, messages: list[_Written | None]) -> None:
        self._clear(*_storage(self.path))

    def _clear(self, files: fs.FileSystem, root: str) -> None:
        """Remove what is left of this run's own folder, such as what failed tasks wrote."""
        if files.get_file_info(self._incoming(root)).type != fs.FileType.NotFound:
            files.delete_dir(self._incoming(root))
