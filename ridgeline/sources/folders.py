"""Folders of whole files as tables, and tables written as folders of files.

Spark's own file sources give an empty file no row.  This source lists the folder itself, so every file
counts, and deals the files out by size.  It reads any store that Arrow knows (local, HDFS, S3, GCS).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "path string, bytes long, content binary"
PART_BYTES = 32 << 20
PART_FILES = 2000
BATCH_BYTES = 4 << 20


@dataclass
class FileList(InputPartition):
    """Files that one task reads: paths from the folder on, and sizes."""

    files: list[tuple[str, int]]


class FolderReader(DataSourceReader):
    """Reads the files below a folder, however deep; `content` is null with the option content=false."""

    def __init__(self, options):
        self.root = options["path"]
        self.content = options.get("content", "true").lower() != "false"

    def partitions(self) -> list[FileList]:
        store, base = fs.FileSystem.from_uri(self.root)
        found = store.get_file_info(fs.FileSelector(base, recursive=True))
        files = sorted((f.path[len(base.rstrip("/")):], f.size) for f in found if f.type == fs.FileType.File)
        parts, room = [FileList([])], PART_BYTES
        for path, size in files:
            if parts[-1].files and (size > room or len(parts[-1].files) == PART_FILES):
                parts.append(FileList([]))
                room = PART_BYTES
            parts[-1].files.append((path, size))
            room -= size
        return parts

    def read(self, partition: FileList) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(self.root)
        rows, held = [], 0

        def batch() -> pa.RecordBatch:
            types = (pa.string(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["path", "bytes", "content"])

        for path, size in partition.files:
            data = None
            if self.content:
                with store.open_input_stream(base.rstrip("/") + path, compression=None) as stream:
                    data = stream.read()
                size = len(data)
            rows.append((path, size, data))
            held += size if self.content else 0
            if held > BATCH_BYTES or len(rows) == PART_FILES:
                yield batch()
                rows, held = [], 0
        yield batch()


class FileFolder(DataSource):
    """The data source behind `read_folder`."""

    @classmethod
    def name(cls) -> str:
        return "file_folder"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options)


def read_folder(spark: SparkSession, root: str, content: bool = True) -> DataFrame:
    """path (from the folder on, starting with '/'), bytes and content of every file, empty ones included."""
    spark.dataSource.register(FileFolder)
    return spark.read.format("file_folder").option("content", str(content).lower()).load(root)


def write_folder(files: DataFrame, root: str) -> int:
    """Write each row's `content` (binary; null as empty) to its `path` below `root`; returns the number of files.

    Tasks that run again write the same files again.  A path that leads out of the folder is refused.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(root)
        made = set()
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                if ".." in path.split("/"):
                    raise ValueError(f"path leads out of the folder: {path}")
                target = f"{base.rstrip('/')}/{path.lstrip('/')}"
                parent = target.rsplit("/", 1)[0]
                if parent not in made:
                    store.create_dir(parent, recursive=True)
                    made.add(parent)
                with store.open_output_stream(target, compression=None) as stream:
                    stream.write(content or b"")
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["n"])

    store, base = fs.FileSystem.from_uri(root)
    store.create_dir(base, recursive=True)
    return files.select("path", F.col("content").cast("binary")).mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0
