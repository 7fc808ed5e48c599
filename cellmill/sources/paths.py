"""File system operations that Spark's readers and writers do not provide.

Functions that take a session work on any file system Spark supports. The others use Arrow and can run on executors.
"""

from __future__ import annotations

import io
import re
from contextlib import closing
from urllib.parse import quote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession

# Maps compressed file extensions to Arrow codec names.
CODECS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute and including the scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and the path within it."""
    return FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", path), safe="/:@"))


def list_files(path: str) -> dict[str, int]:
    """Map each file at or under a fully qualified path to its size. Like Spark, skip names starting with _ or a dot."""
    file_system, root = resolve_arrow_path(path)
    if (file_info := file_system.get_file_info(root)).is_file:
        return {path: file_info.size}
    file_infos = file_system.get_file_info(FileSelector(root, recursive=True))
    sizes = {
        file_info.path.removeprefix(root): file_info.size
        for file_info in file_infos
        if file_info.is_file
    }
    return {
        path + relative_path: size
        for relative_path, size in sizes.items()
        if not re.search("/[._]", relative_path)
    }


def open_input_stream(path: str) -> io.BufferedReader:
    """Open a fully qualified path for reading, decompressing if needed. Only uncompressed files are seekable."""
    file_system, arrow_path = resolve_arrow_path(path)
    codec = next(
        (codec for extension, codec in CODECS.items() if path.endswith(extension)), None
    )
    raw_file = file_system.open_input_file(arrow_path)
    return io.BufferedReader(
        pa.CompressedInputStream(raw_file, codec) if codec else raw_file
    )


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
