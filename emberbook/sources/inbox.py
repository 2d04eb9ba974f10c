"""Read directories of whole-file documents, such as search requests, without skipping any file.

Spark's file sources plan a task for every few dozen files, however small. To avoid that overhead,
file names are shuffled as rows and executors read the files through Arrow.

Explicit file batches and directories that Arrow cannot access still use a Spark file source. It
skips empty files and names it treats as hidden, so those are added from a directory listing.
"""

import os
from collections.abc import Iterator, Sequence
from contextlib import suppress
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    replace,
    timestamp_millis,
    unix_millis,
    url_decode,
)

from emberbook.session import local_table
from emberbook.sources.files import FileState, Location

FILE_STATE_SCHEMA = "file_name string, modified_ms bigint, length bigint"
FILE_SCHEMA = f"{FILE_STATE_SCHEMA}, landed_at timestamp_ntz, body string"
CONTENT_SCHEMA = f"{FILE_STATE_SCHEMA}, content binary"

# A task flushes its buffered rows to Spark once it reaches this many files or bytes.
FILES_HELD, BYTES_HELD = 10_000, 8 << 20
TASKS_PER_CORE = 2


def read_files(folder: Location, files: Sequence[FileState] | None = None) -> DataFrame:
    """Return one ``FILE_SCHEMA`` row per file in the directory, or per entry in ``files`` if given.

    Files modified or deleted since they were listed are skipped. Invalid UTF-8 bytes are replaced.
    """
    use_arrow = files is None and _is_arrow_folder(folder)
    contents = (
        _read_all_files(folder) if use_arrow else _read_listed_files(folder, files)
    )
    return contents.select(
        *("file_name", "modified_ms", "length"),
        timestamp_millis("modified_ms").cast("timestamp_ntz").alias("landed_at"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )


def arrow_uri(folder: Location) -> str:
    """Return the URI that executors use to open a directory through Arrow's file systems."""
    return quote(folder.qualified(), safe=":/@").replace("s3a://", "s3://", 1)


def _is_arrow_folder(folder: Location) -> bool:
    try:
        file_system, path = fs.FileSystem.from_uri(arrow_uri(folder))
        return file_system.get_file_info(path).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _task_count(folder: Location) -> int:
    return TASKS_PER_CORE * folder.spark.sparkContext.defaultParallelism


def _list_file_names(folder: Location) -> DataFrame:
    """Stream each ``file_name`` from a single task, since a listing cannot be parallelized."""
    uri = arrow_uri(folder)

    def iter_file_names() -> Iterator[str]:
        file_system, path = fs.FileSystem.from_uri(uri)
        if not isinstance(file_system, fs.LocalFileSystem):
            entries = file_system.get_file_info(fs.FileSelector(path))
            yield from (entry.base_name for entry in entries if entry.is_file)
            return
        with os.scandir(path) as entries:
            for entry in entries:
                is_checksum = entry.name.startswith(".") and entry.name.endswith(".crc")
                if entry.is_file() and not is_checksum:
                    yield entry.name

    def iter_name_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = iter_file_names()
        while batch := list(islice(names, FILES_HELD)):
            yield pa.record_batch({"file_name": batch})

    return folder.spark.range(1, numPartitions=1).mapInArrow(
        iter_name_batches, "file_name string"
    )


def _read_all_files(folder: Location) -> DataFrame:
    uri = arrow_uri(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = fs.FileSystem.from_uri(uri)
        buffer, buffered_bytes = [], 0
        for name in (name for batch in batches for name in batch[0].to_pylist()):
            file_info = file_system.get_file_info(f"{path}/{name}")
            if not file_info.is_file:
                continue
            with suppress(FileNotFoundError), file_system.open_input_file(
                file_info.path
            ) as source:
                content = source.read()
                row = {
                    "file_name": name,
                    "modified_ms": file_info.mtime_ns // 1_000_000,
                }
                buffer.append(row | {"length": len(content), "content": content})
                buffered_bytes += len(content)
            if len(buffer) >= FILES_HELD or buffered_bytes >= BYTES_HELD:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    file_names = _list_file_names(folder).repartition(_task_count(folder), "file_name")
    return file_names.mapInArrow(read_partition, CONTENT_SCHEMA)


def _read_listed_files(
    folder: Location, files: Sequence[FileState] | None
) -> DataFrame:
    spark = folder.spark
    listing = folder.files() if files is None else files
    contents = _read_visible_files(folder)
    if files is not None:
        min_mtime = timestamp_millis(
            lit(min((file.modified_ms for file in files), default=0))
        )
        requested_files = local_table(spark, FILE_STATE_SCHEMA, files)
        recent_files = contents.where(col("modificationTime") >= min_mtime)
        contents = recent_files.join(
            requested_files, requested_files.columns, "left_semi"
        )

    empty_files = local_table(
        spark, FILE_STATE_SCHEMA, [file for file in listing if not file.length]
    )
    contents = contents.drop("modificationTime").union(
        empty_files.withColumn("content", lit(b""))
    )
    if skipped_files := [
        file for file in listing if file.length and _is_unreadable_by_spark(file.name)
    ]:
        contents = contents.union(
            _fetch_contents(
                folder, local_table(spark, FILE_STATE_SCHEMA, skipped_files)
            )
        )
    return contents


def _is_unreadable_by_spark(name: str) -> bool:
    """Return whether Spark treats the file as hidden or cannot open it (a colon in the name)."""
    is_hidden_or_copying = name.startswith(".") or name.endswith("._COPYING_")
    is_internal = name.startswith("_") and "=" not in name
    is_summary = name.startswith(("_metadata", "_common_metadata"))
    return ":" in name or ((is_hidden_or_copying or is_internal) and not is_summary)


def _read_visible_files(folder: Location) -> DataFrame:
    # Read as binary, since the text source would fail on an extension that implies compression.
    files = folder.spark.read.load(folder.path, "binaryFile", ignoreMissingFiles=True)
    # Spark reports URI-encoded names; escape plus signs so they are not decoded as spaces.
    name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return files.where(~col("_metadata.file_name").contains(":")).select(
        name.alias("file_name"),
        unix_millis("modificationTime").alias("modified_ms"),
        *("length", "content", "modificationTime"),
    )


def _fetch_contents(folder: Location, files: DataFrame) -> DataFrame:
    """Read the ``content`` of the listed files on the executors."""
    uri = arrow_uri(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for index, file in enumerate(batch.to_pylist()):
                with suppress(FileNotFoundError):
                    with file_system.open_input_file(
                        f"{path}/{file['file_name']}"
                    ) as source:
                        content = source.read()
                    if len(content) == file["length"]:
                        yield batch.slice(index, 1).append_column(
                            "content", pa.array([content])
                        )

    return files.mapInArrow(read_partition, f"{FILE_STATE_SCHEMA}, content binary")
