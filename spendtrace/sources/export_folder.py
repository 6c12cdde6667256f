"""Read CSV files of any name and size into the schema of the landed exports table.

Each file yields one row (a split) per block in which a record starts. A split is a standalone CSV
text, made of the header and consecutive complete records, and carries the count of preceding
records. Parsed records, record numbers and rejects are therefore independent of split boundaries.

Splitting on newlines is unsafe because a newline may be inside a quoted field, which depends on all
preceding content. Each block is therefore scanned under both initial quote states, and a window
over the per-block stats finds where its first record starts. Only byte ranges are shuffled, never
the text.

Spark's built-in readers skip names that start with `_` or `.`, so the files are opened with Arrow.
"""

import gzip
import io
import posixpath
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, decode, expr, length, lit, size
from pyspark.sql.pandas.types import to_arrow_schema

from spendtrace.functions.csv_text import (
    csv_first_record,
    csv_records,
    ends_within_quotes,
)
from spendtrace.session import (
    get_target_parallelism,
    distribute_package,
    create_literal_df,
)
from spendtrace.sources.order_exports import has_required_columns
from spendtrace.storage.files import resolve_arrow_path, qualify_path
from spendtrace.storage.scratch import materialize

BLOCK_BYTES = 4 * 2**20
# A record must fit in task memory. A longer one (e.g. after an unclosed quote) fails the run.
MAX_RECORD_BYTES = 128 * 2**20

_END_OF_FILE = 2**62
_GZIP_MAGIC = b"\x1f\x8b"
_LISTING = "path string, file_name string, exported_at timestamp, size long"
_FILE_COLUMNS = ("path", "file_id", "file_name", "exported_at", "zipped")
_FILE_WINDOW = "PARTITION BY file_id ORDER BY start"

# (byte offset, data) pairs read from a file.
_ByteChunks = Iterator[tuple[int, bytes]]


@dataclass(frozen=True)
class _ByteRangeReader:
    """Reads byte ranges (`start` to `stop`) on executors, adding `position` and `bytes` columns."""

    file_system: FileSystem
    block_bytes: int
    longest_run: int

    def whole(self, ranges_df: DataFrame) -> DataFrame:
        """Read each byte range into a single row."""
        return self._read(ranges_df, self._whole_range)

    def in_blocks(self, ranges_df: DataFrame) -> DataFrame:
        """Read the complete lines that start in each range, roughly one block per row."""
        return self._read(ranges_df, self._line_blocks)

    def _whole_range(self, stream: BinaryIO, start: int, stop: int) -> _ByteChunks:
        yield stream.seek(start), stream.read(min(stop - start, self.longest_run))

    def _line_blocks(self, stream: BinaryIO, start: int, stop: int) -> _ByteChunks:
        if start:
            stream.seek(start - 1)
            stream.readline(stop - start + 1)
        while (offset := stream.tell()) < stop:
            chunk = stream.read(min(stop - offset, self.block_bytes) - 1)
            chunk += stream.readline(self.longest_run)
            yield offset, chunk if offset else chunk.removeprefix(BOM_UTF8)
            if not chunk:
                break

    def _rows(
        self, ranges: list[dict], chunker: Callable[..., _ByteChunks]
    ) -> Iterator[dict]:
        for (path, zipped), rows in groupby(ranges, itemgetter("path", "zipped")):
            with io.BufferedReader(self.file_system.open_input_file(path)) as raw_file:
                is_gzip = zipped and raw_file.peek().startswith(_GZIP_MAGIC)
                stream = gzip.GzipFile(fileobj=raw_file) if is_gzip else raw_file
                for row in rows:
                    for offset, chunk in chunker(stream, row["start"], row["stop"]):
                        if len(chunk) >= self.longest_run:
                            raise ValueError(
                                f"{path} has an endless record after byte {offset}"
                            )
                        yield {**row, "position": offset, "bytes": chunk}

    def _read(
        self, ranges_df: DataFrame, chunker: Callable[..., _ByteChunks]
    ) -> DataFrame:
        schema = (
            ranges_df.schema.toNullable().add("position", "long").add("bytes", "binary")
        )
        arrow_schema = to_arrow_schema(schema)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, buffered_bytes = [], 0
            for row in (
                row
                for batch in batches
                for row in self._rows(batch.to_pylist(), chunker)
            ):
                buffer.append(row)
                if (
                    buffered_bytes := buffered_bytes + len(row["bytes"])
                ) >= self.block_bytes:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

        distribute_package(ranges_df.sparkSession)
        num_partitions = get_target_parallelism(ranges_df.sparkSession)
        df = ranges_df.repartition(
            num_partitions, "file_id", expr("if(zipped, 0, start)")
        )
        return df.sortWithinPartitions("file_id", "start").mapInArrow(
            read_partition, schema
        )


def read_export_folder(
    spark: SparkSession,
    path: str,
    block_bytes: int = BLOCK_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read a single file, or a folder recursively. Raise FileNotFoundError if there are no files.

    `file_name` is the path relative to the folder, `file_id` is its hash, and `exported_at` is the
    modification time. Gzip files with a `.gz` extension are decompressed.
    """
    file_system, root = resolve_arrow_path(qualify_path(spark, path))
    file_infos = [file_system.get_file_info(root)]
    if file_infos[0].is_file:
        root = posixpath.dirname(root)
    else:
        selector = FileSelector(root, allow_not_found=True, recursive=True)
        file_infos = [
            entry for entry in file_system.get_file_info(selector) if entry.is_file
        ]
    if not file_infos:
        raise FileNotFoundError(f"No order exports at {path}")

    rows = [
        (f.path, posixpath.relpath(f.path, root), f.mtime, f.size) for f in file_infos
    ]
    files_df = create_literal_df(spark, rows, _LISTING).selectExpr(
        "*", "xxhash64(file_name) AS file_id", "path ILIKE '%.gz' AS zipped"
    )
    reader = _ByteRangeReader(file_system, block_bytes, block_bytes + max_record_bytes)
    is_one_block = expr(f"size <= {block_bytes} AND NOT zipped")
    splits_df = files_df.where(is_one_block).selectExpr(
        *_FILE_COLUMNS,
        "0L AS start",
        "size AS stop",
        "0 AS records_before",
        "'' AS header",
    )
    if not files_df.where(~is_one_block).isEmpty():
        splits_df = splits_df.unionByName(
            _plan_file_splits(reader, files_df.where(~is_one_block))
        )
    content_expr = "header || string(bytes) AS content"
    return reader.whole(splits_df).selectExpr(
        "file_id", "file_name", "exported_at", content_expr, "records_before"
    )


def _plan_file_splits(reader: _ByteRangeReader, files_df: DataFrame) -> DataFrame:
    """Compute each split's `start`, `stop`, `records_before`, and the `header` to prepend."""
    prior_count = f"sum(records) OVER ({_FILE_WINDOW}) - records"
    splits_df = materialize(
        _resolve_record_starts(_scan_blocks(reader, files_df))
        .selectExpr(
            "*",
            f"{prior_count} AS earlier",
            f"row_number() OVER ({_FILE_WINDOW}) = 1 AS is_first",
        )
        .where("is_first OR records > 0 AND earlier > 0")
        .selectExpr(
            *_FILE_COLUMNS,
            "if(is_first, 0, start + continued) AS start",
            f"lead(start + continued, 1, {_END_OF_FILE}) OVER ({_FILE_WINDOW}) AS stop",
            "int(greatest(earlier - 1, 0)) AS records_before",
        ),
        "pieces",
    )
    first_splits_df = splits_df.where("start = 0")
    # A file with an invalid header is rejected once, via its first split; the rest are not read.
    headers_df = (
        reader.whole(first_splits_df)
        .select("file_id", csv_first_record("string(bytes)").alias("header"))
        .where(has_required_columns("header"))
        .selectExpr("file_id", r"header || '\r\n' AS header")
    )
    remaining_splits_df = splits_df.where("start > 0").join(headers_df, "file_id")
    return first_splits_df.withColumn("header", lit("")).unionByName(
        remaining_splits_df
    )


def _scan_blocks(reader: _ByteRangeReader, files_df: DataFrame) -> DataFrame:
    """Compute per-block stats for both initial states: outside and inside a quoted field."""
    # Gzip is not splittable, so it is read sequentially and divided into blocks while streaming.
    start_expr = (
        f"explode(sequence(0, if(zipped, 0, size - 1), {reader.block_bytes})) AS start"
    )
    stop_expr = f"if(zipped, {_END_OF_FILE}, start + {reader.block_bytes}) AS stop"
    ranges_df = files_df.selectExpr(*_FILE_COLUMNS, start_expr).selectExpr(
        "*", stop_expr
    )
    # Latin-1 has one byte per character and encodes quotes, commas and newlines the same as UTF-8.
    blocks_df = reader.in_blocks(ranges_df).withColumn(
        "text", decode("bytes", "ISO-8859-1")
    )
    quoted_text = """'"' || text"""
    return blocks_df.select(
        *_FILE_COLUMNS,
        col("position").alias("start"),
        ends_within_quotes("text").cast("int").alias("opens"),
        ends_within_quotes(quoted_text).cast("int").alias("stays_open"),
        size(csv_records("text")).alias("records_if_outside"),
        (size(csv_records(quoted_text)) - 1).alias("records_if_within"),
        (length(csv_first_record(quoted_text)) - 1).alias("continued_if_within"),
    )


def _resolve_record_starts(block_stats_df: DataFrame) -> DataFrame:
    """Count the `records` starting in each block and the bytes `continued` from the prior record.

    A block either preserves the quote state, flips it, or resets it to a fixed value. The state
    after a block is therefore the parity of the sum of `opens` from the last resetting block on.
    """
    reset_baseline = (
        f"max(if(opens = stays_open, openings - opens, 0)) OVER ({_FILE_WINDOW})"
    )
    return (
        block_stats_df.selectExpr("*", f"sum(opens) OVER ({_FILE_WINDOW}) AS openings")
        .selectExpr("*", f"(openings - {reset_baseline}) % 2 = 1 AS ends_within")
        .selectExpr(
            "*", f"lag(ends_within, 1, false) OVER ({_FILE_WINDOW}) AS begins_within"
        )
        .selectExpr(
            *_FILE_COLUMNS,
            "start",
            "if(begins_within, records_if_within, records_if_outside) AS records",
            "if(begins_within, continued_if_within, 0) AS continued",
        )
    )
