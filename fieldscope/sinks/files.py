"""One file per row, in place only when the whole write has succeeded.

Tasks write into a folder of this write alone, under the target. When all
have finished its files move into place, folders that are new as a whole, so
readers never meet half a file or half a dataset. A failed write leaves nothing; a
write that was killed leaves its own folder, named ``_pending-...``, which later writes ignore.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from fieldscope.functions.storage import read_file, storage


@dataclass
class FilesWritten(WriterCommitMessage):
    count: int


class FileWriter(DataSourceArrowWriter):
    """Writes rows of ``path`` (below the target), ``content`` and ``origin``, the file to copy where content is null."""

    def __init__(self, target: str):
        self.target = target.rstrip("/")
        self.pending = f"{self.target}/_pending-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FilesWritten:
        files, pending = storage(self.pending)
        count, folders = 0, set()
        for batch in iterator:
            for path, content, origin in zip(*(batch.column(name) for name in ("path", "content", "origin"))):
                place = f"{pending}/{path.as_py()}"
                if (folder := place.rpartition("/")[0]) not in folders:
                    files.create_dir(folder)
                    folders.add(folder)
                # A second attempt of the task may write the same file at the same time.
                part = f"{place}.{uuid.uuid4().hex}"
                with files.open_output_stream(part) as stream:
                    stream.write(content.as_py() if content.is_valid else read_file(origin.as_py()))
                files.move(part, place)
                count += 1
        return FilesWritten(count)

    def commit(self, messages: list[FilesWritten | None]) -> None:
        files, pending = storage(self.pending)
        if files.get_file_info(pending).type == fs.FileType.Directory:
            move_into(files, pending, storage(self.target)[1])
            files.delete_dir(pending)

    def abort(self, messages: list[FilesWritten | None]) -> None:
        files, pending = storage(self.pending)
        if files.get_file_info(pending).type == fs.FileType.Directory:
            files.delete_dir(pending)


def move_into(files: fs.FileSystem, source: str, target: str) -> None:
    """Move what ``source`` holds into ``target``; only folders that both have are gone through."""
    for found in files.get_file_info(fs.FileSelector(source)):
        place = f"{target}/{found.base_name}"
        if found.type == fs.FileType.Directory and files.get_file_info(place).type == fs.FileType.Directory:
            move_into(files, found.path, place)
        else:
            files.move(found.path, place)


class FileSink(DataSource):
    """The writer as a Spark data source; option ``path`` names the target folder."""

    @classmethod
    def name(cls) -> str:
        return "files"

    def schema(self) -> str:
        return "path string, content binary, origin string"

    def writer(self, schema, overwrite: bool) -> FileWriter:
        return FileWriter(self.options["path"])


def write_files(rows: DataFrame, target: str) -> None:
    """Write each row's ``content``, or a copy of the file ``origin``, to ``path`` below the folder ``target``.

    Files that exist are replaced, others stay. Give every path once: of rows
    with one path any may win (see :func:`fieldscope.sinks.yolo.first_of_each_name`).
    """
    rows.sparkSession.dataSource.register(FileSink)
    origin = F.col("origin") if "origin" in rows.columns else F.lit(None)
    (rows.select("path", F.col("content").cast("binary").alias("content"), origin.cast("string").alias("origin"))
     .write.format("files").mode("append").save(target))
