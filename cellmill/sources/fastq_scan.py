"""A data source that reads FASTQ files in independent byte ranges, without a shuffle.

A record is any four consecutive lines of the form: '@' and a name, letters only, '+', and one quality per letter.
This pattern can be detected anywhere in a file without counting lines from the start, so a range does not depend on
the previous one, and a missing or extra line affects only the record it occurs in. A range owns the records whose
first line starts inside it, and reads three lines past its end to complete them.

Files are opened through Arrow, so they must be on a file system it supports: a mounted one, HDFS, S3 or GCS.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from cellmill.sources.fastq import record_fields
from cellmill.sources.paths import CODECS, list_files, open_input_stream, qualify_path

MAX_SPLIT_BYTES = 128 * 2**20

_MIN_SPLIT_BYTES = 2**20
_BLOCK_BYTES = 4 * 2**20
_LINES_AFTER_HEADER = 3
_MAX_CHARACTER_BYTES = 4
_RECORD_SCHEMA = pa.schema(
    {"file_path": pa.string(), "byte_offset": pa.int64()}
    | dict.fromkeys(("header", "bases", "qualities"), pa.string())
)


def scan_fastq(
    spark: SparkSession,
    path: str,
    split_bytes: int | None = None,
    mark_files: bool = False,
) -> DataFrame:
    """Read the records of a file, or of all files under a directory, with their ``file_path`` and ``byte_offset``.

    Each task reads about ``split_bytes``: a range of a large file or several small files. The default is one task per
    core, capped at 128 MiB per task. Compressed files are not splittable, and their offsets refer to the uncompressed
    data. With ``mark_files``, each file gets an extra marker row in which every column except the path is null.
    """
    spark.dataSource.register(FastqSource)
    reader = spark.read.format(FastqSource.name()).options(
        splitBytes=split_bytes or 0,
        minSplits=spark.sparkContext.defaultParallelism,
        markFiles=mark_files,
    )
    fields = (field.alias(name) for name, field in record_fields().items())
    return reader.load(qualify_path(spark, path)).select(
        "file_path", "byte_offset", *fields
    )


class FastqSource(DataSource):
    """Data source for the 'fastq' format. See ``scan_fastq`` for the options."""

    @classmethod
    def name(cls) -> str:
        return "fastq"

    def schema(self) -> str:
        return "file_path string, byte_offset bigint, header string, bases string, qualities string"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _FastqReader(self.options)


class ByteRange(NamedTuple):
    """A file range covering the lines that begin at a byte offset in [``start``, ``stop``)."""

    file_path: str
    start: int
    stop: int


def plan_splits(
    file_sizes: Mapping[str, int], split_bytes: int
) -> list[list[ByteRange]]:
    """Split large files and combine small ones, so that every split except the last has about ``split_bytes``."""
    splits, remaining_bytes = [[]], split_bytes
    for file_path, size in sorted(file_sizes.items()):
        is_compressed = file_path.endswith(tuple(CODECS))
        boundaries = [] if is_compressed else range(remaining_bytes, size, split_bytes)
        for start, stop in pairwise([0, *boundaries, size]):
            splits[-1].append(
                ByteRange(
                    file_path, start, sys.maxsize if is_compressed and size else stop
                )
            )
            remaining_bytes -= stop - start
            if remaining_bytes <= 0:
                splits.append([])
                remaining_bytes = split_bytes
    return [split for split in splits if split]


def read_range(
    byte_range: ByteRange, block_bytes: int = _BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the records that start in a byte range. Invalid UTF-8 is replaced with U+FFFD."""
    lines = pa.array([], pa.large_string())
    offsets = np.zeros(0, np.int64)
    with open_input_stream(byte_range.file_path) as stream:
        position, remainder_reader = _seek_first_line(
            stream, byte_range
        ), _LineRemainderReader(stream, block_bytes)
        while position < byte_range.stop and (
            block := stream.read(min(block_bytes, byte_range.stop - position))
        ):
            remainder, n_read = (
                (b"", 0) if block.endswith(b"\n") else remainder_reader.read()
            )
            block_start, position = position, position + len(block) + n_read
            lookahead = [
                remainder_reader.read()[0]
                for _ in range(
                    _LINES_AFTER_HEADER if position >= byte_range.stop else 0
                )
            ]
            line_starts, new_lines = _split_lines(
                b"".join([block, remainder, *lookahead])
            )
            lines = pa.concat_arrays([lines[-_LINES_AFTER_HEADER:], new_lines])
            offsets = np.concatenate(
                [offsets[-_LINES_AFTER_HEADER:], block_start + line_starts]
            )
            yield _build_record_batch(lines, byte_range.file_path, offsets)


class _LineRemainderReader:
    """Reads the rest of the current line, which can be gigabytes long in a corrupt file.

    Letter-only content is kept in full, since it may be a sequence. Other content is truncated, but stays longer
    than any sequence seen so far so that it cannot be mistaken for a matching quality line.
    """

    def __init__(self, stream: io.BufferedReader, block_bytes: int) -> None:
        self._stream = stream
        self._block_bytes = block_bytes
        self._most_letters = block_bytes

    def read(self) -> tuple[bytes, int]:
        """Return the rest of the line, possibly truncated, and the number of bytes consumed."""
        chunks, n_read, is_alpha, chunk = [], 0, True, b""
        while not chunk.endswith(b"\n") and (
            chunk := self._stream.readline(self._block_bytes)
        ):
            if is_alpha or n_read <= _MAX_CHARACTER_BYTES * self._most_letters:
                chunks.append(chunk.removesuffix(b"\n"))
                is_alpha &= chunks[-1].isalpha() or not chunks[-1]
            n_read += len(chunk)
        if is_alpha:
            self._most_letters = max(self._most_letters, self._block_bytes + n_read)
        return b"".join([*chunks, b"\n"]) if n_read else b"", n_read


class _FastqReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._marks_files = options.get("markFiles") == "true"
        self._split_bytes = int(options.get("splitBytes", 0))
        self._min_splits = int(options.get("minSplits", 1))

    def partitions(self) -> list[InputPartition]:
        file_sizes = list_files(self._path)
        target_split_bytes = max(
            sum(file_sizes.values()) // self._min_splits + 1, _MIN_SPLIT_BYTES
        )
        splits = plan_splits(
            file_sizes, self._split_bytes or min(target_split_bytes, MAX_SPLIT_BYTES)
        )
        return [InputPartition(split) for split in splits or [[]]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for byte_range in partition.value:
            if self._marks_files and byte_range.start == 0:
                yield pa.RecordBatch.from_pylist(
                    [{"file_path": byte_range.file_path}], _RECORD_SCHEMA
                )
            yield from (batch for batch in read_range(byte_range) if len(batch))


def _seek_first_line(stream: io.BufferedReader, byte_range: ByteRange) -> int:
    """Seek to the first line that starts in the range, or to the range's end if there is none. Return the offset."""
    if byte_range.start == 0:
        return 0
    stream.seek(byte_range.start - 1)
    return (
        byte_range.start
        - 1
        + len(stream.readline(byte_range.stop - byte_range.start + 1))
    )


def _split_lines(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """Return the line start offsets and the lines. Only a line feed or the end of the text terminates a line."""
    lines = pc.split_pattern(
        pa.array([text.removesuffix(b"\n")], pa.large_binary()), "\n"
    ).flatten()
    line_starts = np.cumulative_sum(
        pc.binary_length(lines).to_numpy() + 1, include_initial=True
    )[:-1]
    try:
        return line_starts, lines.cast(pa.large_string())
    except pa.ArrowInvalid:
        return line_starts, pa.array(
            [line.decode(errors="replace") for line in lines.to_pylist()],
            pa.large_string(),
        )


def _build_record_batch(
    lines: pa.Array, file_path: str, offsets: np.ndarray
) -> pa.RecordBatch:
    is_header, is_separator = (
        np.array(pc.starts_with(lines, prefix)) for prefix in "@+"
    )
    lengths = pc.utf8_length(lines).to_numpy()
    header_idx = np.flatnonzero(
        is_header[:-3] & is_separator[2:-1] & (lengths[1:-2] == lengths[3:])
    )
    header_idx = header_idx[
        np.array(pc.ascii_is_alpha(lines.take(header_idx + 1)))
        | (lengths[header_idx + 1] == 0)
    ]
    columns = [
        pa.repeat(file_path, len(header_idx)),
        offsets[header_idx],
        *(lines.take(header_idx + i) for i in (0, 1, 3)),
    ]
    return pa.record_batch(columns, _RECORD_SCHEMA.names).cast(_RECORD_SCHEMA)
