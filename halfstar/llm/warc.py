"""Write WARC archives, make them splittable, and read them in parallel.

An archive compressed as a single gzip stream can only be read sequentially by one task.
`normalise_archives` does this once, rewriting each record as a separate gzip member and storing its
offset and length in a sidecar index. Any task can then read any range of records.

Tasks access archives through PyArrow filesystems; only mounted folders are tested. Files are
written under a temporary name and renamed on completion. The final name is derived from the task's
input, so task retries are idempotent.
"""

import gzip
import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm.tables import sanitize_text
from halfstar.llm.tasks import BLOCK_BYTES, Batches, map_batches
from halfstar.llm.warc_records import (
    CHUNK_BYTES,
    MalformedRecord,
    build_page_record,
    parse_record,
    split_records,
)
from halfstar.operators.joins import join_lookups
from halfstar.sources.files import Folder
from halfstar.sources.scratch import materialize

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"

# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100

# Default capture timestamp, used when the caller does not provide one.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Target number of compressed bytes per read task.
SPLIT_BYTES = 64 << 20

INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, record_type string, url string"
)
REPORT_SCHEMA = "archive string, n_records bigint, n_bytes bigint, error string"
RECORD_SCHEMA = (
    "archive string, offset bigint, record_id string, record_type string, page_id bigint, "
    "refers_to bigint, url string, payload binary, payload_bytes bigint, payload_digest string"
)

_INDEXED_FIELDS = {"record_type": "warc-type", "url": "warc-target-uri"}
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )


@contextmanager
def _atomic_output_file(folder: str, name: str) -> Iterator[BinaryIO]:
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid4().hex}.pending"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _prepare_output_folder(spark: SparkSession, path: str) -> str:
    folder = Folder(spark, path)
    folder.make_empty()
    return folder.uri


def plan_records(
    pages_df: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Return each page's `build_page_record` arguments. Deduplication shuffles only the digests."""
    payload = sanitize_text("html").cast("binary")
    records_df = pages_df.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    digest_groups = records_df.where(
        F.col("payload_bytes") >= min_revisit_bytes
    ).groupBy("payload_digest")
    duplicates_df = digest_groups.agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    ).where("n > 1")
    is_revisit = F.isnotnull("first") & ~F.col("first").eqNullSafe(F.col("page_id"))
    return (
        join_lookups(
            records_df, {"payload_digest": materialize(duplicates_df.drop("n"))}
        )
        .withColumn("payload", F.when(~is_revisit, F.col("payload")))
        .withColumn("refers_to", F.when(is_revisit, F.col("first")))
        .drop("first")
    )


def _write_partition(batches: Batches, folder: str, date: str, level: int) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    if (first_row := next(rows, None)) is None:
        return
    name = f"pages-{TaskContext.get().partitionId():06d}{ARCHIVE_SUFFIX}"
    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
    n_records = 0
    with _atomic_output_file(folder, name) as archive:
        for n_records, row in enumerate(chain([first_row], rows), 1):
            archive.write(compressor.compress(build_page_record(**row, date=date)))
        archive.write(compressor.flush())
    yield pa.record_batch({"archive": [name], "n_records": [n_records]})


def write_archives(
    pages_df: DataFrame,
    folder: str,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    level: int = zlib.Z_BEST_SPEED,
) -> DataFrame:
    """Write one record per page, as one gzip stream per task. Return `archive` and `n_records`.

    The payload is the full `html` in UTF-8, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: every row with the lowest `page_id` becomes a response
    record, and the rest become revisit records that refer to it. A null id is never referenced. A
    null `url` is omitted, and spaces and control characters in URLs are percent-encoded. Other
    columns are ignored. `folder` must be new or empty, and stays empty if the input is empty.
    """
    write_partition = partial(
        _write_partition,
        folder=_prepare_output_folder(pages_df.sparkSession, folder),
        date=date,
        level=level,
    )
    records_df = plan_records(pages_df, min_revisit_bytes)
    return materialize(
        map_batches(records_df, write_partition, "archive string, n_records bigint")
    )


def _normalise_archive(source_path: str, folder: str, level: int) -> dict[str, object]:
    name = source_path.rpartition("/")[2]
    report = {"archive": name, "n_records": 0, "n_bytes": 0, "error": None}
    # Commit the index after the archive so that it never references a missing file.
    with (
        _open_input_file(source_path) as source_file,
        _atomic_output_file(folder, name + INDEX_SUFFIX) as index,
        _atomic_output_file(folder, name) as archive,
    ):
        try:
            for headers, chunks in split_records(
                gzip.GzipFile(fileobj=source_file, mode="rb")
            ):
                compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
                member = b"".join(
                    [*map(compressor.compress, chunks), compressor.flush()]
                )
                location = {
                    "archive": name,
                    "offset": report["n_bytes"],
                    "length": len(member),
                }
                metadata = {
                    column: headers.get(field)
                    for column, field in _INDEXED_FIELDS.items()
                }
                archive.write(member)
                index.write(json.dumps(location | metadata).encode() + b"\n")
                report["n_records"] += 1
                report["n_bytes"] += len(member)
        except (MalformedRecord, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["error"] = str(error)
    return report


def normalise_archives(
    spark: SparkSession,
    source_folder: str,
    target_folder: str,
    level: int = zlib.Z_DEFAULT_COMPRESSION,
) -> DataFrame:
    """Rewrite each `*.warc.gz` in `source_folder` with one gzip member per record and an index.

    Each file is decompressed in a single streaming pass, with only one compressed record in memory
    at a time. Multi-member input files are supported. The returned report has one row per non-empty
    file. For a corrupt file, records before the corruption are kept and `error` is set in the
    report. `target_folder` must be new or empty.
    """
    folder = _prepare_output_folder(spark, target_folder)
    schema = _arrow_schema(REPORT_SCHEMA)

    def normalise_partition(batches: Batches) -> Batches:
        for batch in batches:
            reports = [
                _normalise_archive(path, folder, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, schema)

    files_df = spark.read.load(
        str(source_folder), "binaryFile", pathGlobFilter=f"*{ARCHIVE_SUFFIX}"
    )
    return materialize(
        map_batches(files_df.select("path"), normalise_partition, REPORT_SCHEMA)
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes of a normalised folder, with one `INDEX_SCHEMA` row per record."""
    return spark.read.json(str(folder), INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}")


def _read_members(batches: Batches, folder: str, schema: pa.Schema) -> Batches:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    rows, n_bytes = [], 0
    for name, archive_entries in groupby(entries, itemgetter("archive")):
        with _open_input_file(f"{folder}/{name}") as archive:
            buffer_start, buffer = 0, b""
            for entry in archive_entries:
                offset, length = entry["offset"], entry["length"]
                if offset + length > buffer_start + len(buffer):
                    buffer_start, buffer = offset, archive.read_at(
                        max(length, CHUNK_BYTES), offset
                    )
                member = buffer[offset - buffer_start : offset - buffer_start + length]
                record = zlib.decompress(member, _GZIP_FORMAT)
                rows.append(entry | parse_record(record))
                n_bytes += len(record)
                if n_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(
    spark: SparkSession, folder: str, index_df: DataFrame | None = None
) -> DataFrame:
    """Read a normalised folder as `RECORD_SCHEMA` rows. Revisit records have no `payload`.

    Records are distributed evenly across tasks, regardless of individual archive size. Pass a
    subset of the `read_index` rows as `index_df` to fetch only those records. `page_id` and
    `refers_to` are null for records not written by `write_archives`.
    """
    index_df = read_index(spark, folder) if index_df is None else index_df
    locations_df = materialize(index_df.select("archive", "offset", "length"))
    n_bytes = locations_df.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(spark.sparkContext.defaultParallelism, n_bytes // SPLIT_BYTES)
    sort_cols = "archive", "offset"
    partitioned_df = locations_df.repartitionByRange(
        n_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    uri = Folder(spark, folder).uri
    schema = _arrow_schema(RECORD_SCHEMA)
    return map_batches(
        partitioned_df, partial(_read_members, folder=uri, schema=schema), RECORD_SCHEMA
    )
