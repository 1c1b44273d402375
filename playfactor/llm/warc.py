"""Write pages to sharded, byte-for-byte deterministic WARC files, and read them back.

Pages are globally sorted by URL, and each range partition is compressed into a segment. Cumulative
record sizes determine the shard boundaries regardless of partitioning. Each shard is assembled from
segment slices, so payloads are shuffled only once. Tasks write to a temporary file and rename it,
which makes retries and duplicate attempts idempotent. The manifest is committed last, and readers
use only the files it lists.
"""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    length,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playfactor.llm.columns import digest, utf8_bytes
from playfactor.llm.scratch import ScratchDirectory
from playfactor.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from playfactor.runtime import (
    broadcast_if_small,
    count_partitions_needed,
    create_small_df,
)
from playfactor.sources import files

MANIFEST_SCHEMA = "file string, n_pages bigint, n_bytes bigint, sha256 string"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, response_id string, "
    "payload_digest string, payload binary"
)

_SORT_COLUMNS = ("url", "page_id", "key")
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing a WARC archive.

    Each shard holds the records that start in the same ``file_bytes`` range of compressed output.
    Payloads of at least ``revisit_bytes`` are deduplicated. Pages have no timestamp, so all records
    use ``date``.
    """

    file_bytes: int = 64 << 20
    revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"

    def __post_init__(self) -> None:
        if self.file_bytes < 1:
            raise ValueError("file_bytes must be at least 1")


def write_archive(
    pages: DataFrame, archive_dir: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write a record for each ``page_id, url, html`` and return the manifest, one row per file.

    Among pages with the same large payload, the one with the highest ID becomes the response record
    and the rest become revisit records. Null HTML is written as an empty payload. A null ID sorts
    lowest, a null or empty URL is written as ``about:blank``, and both are read back as null. Rows
    are deduplicated on these three columns and other columns are ignored. Empty input produces an
    empty manifest.

    ``archive_dir`` must be accessible to PyArrow on every executor. A committed archive is never
    overwritten, but an interrupted write can be retried. Records are never split across files,
    regardless of size.
    """
    spark, archive_dir = pages.sparkSession, files.qualify_path(
        pages.sparkSession, archive_dir
    )
    if files.exists(spark, f"{archive_dir}/manifest"):
        raise FileExistsError(f"{archive_dir} already holds an archive")

    with ScratchDirectory(spark) as scratch:
        records = _prepare_records(pages, settings)
        segment_dir = files.qualify_path(spark, scratch.path())
        offsets = scratch.table(_write_segments(records, segment_dir, settings.date))
        written_files = (
            _plan_shard_slices(offsets, settings.file_bytes)
            .groupBy("shard")
            .applyInArrow(
                lambda slices: _write_file(
                    slices, segment_dir, archive_dir, settings.date
                ),
                MANIFEST_SCHEMA,
            )
        )
        manifest = scratch.table(written_files)
        temp_path = f"{archive_dir}/_pending/manifest-{uuid.uuid4().hex}"
        manifest.coalesce(1).sortWithinPartitions("file").write.json(temp_path)
    files.rename(spark, temp_path, f"{archive_dir}/manifest")
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the manifest listing the files of a committed archive."""
    if not files.exists(spark, f"{archive_dir}/manifest"):
        raise FileNotFoundError(f"{archive_dir} holds no committed archive")
    return files.read_report(spark, f"{archive_dir}/manifest", MANIFEST_SCHEMA)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive into a DataFrame with ``RECORD_SCHEMA``, one row per record.

    Revisit records have a ``response_id`` and an empty payload. Each file is streamed by a single
    task, which fails if the checksum does not match the manifest.
    """
    manifest, archive_dir = read_manifest(spark, archive_dir), files.qualify_path(
        spark, archive_dir
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
            rows, n_bytes = [], 0
            for row in _read_file(archive_dir, manifest_entry):
                rows.append(row)
                n_bytes += len(row["payload"]) + len(row["url"] or "") + 256
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    file_tasks = manifest.coalesce(1).withColumn(
        "task", monotonically_increasing_id().cast("int")
    )
    return file_tasks.repartitionById(max(1, manifest.count()), "task").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def with_responses(records: DataFrame, *columns: str) -> DataFrame:
    """Add a ``response`` struct of ``columns`` from the record that stores each row's payload."""
    response = struct(*columns).alias("response")
    is_revisit = isnotnull("response_id")
    responses = records.where(~is_revisit).select("*", response)
    response_lookup = responses.select(
        col("record_id").alias("response_id"), "response"
    )
    return responses.unionByName(
        records.where(is_revisit).join(response_lookup, "response_id", "left")
    )


def _prepare_records(pages: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Compute each page's record fields. Revisits have an ``original`` instead of a payload."""
    pages = pages.select(
        "page_id",
        "url",
        utf8_bytes("html").alias("payload"),
        digest("html").alias("sum"),
    )
    pages = pages.withColumn("key", digest(to_json(struct("page_id", "url", "sum"))))
    large_payloads = pages.where(length("payload") >= settings.revisit_bytes).groupBy(
        "sum"
    )
    canonical_page = F.max(struct("page_id", "key", "url")).alias("last")
    duplicates = large_payloads.agg(canonical_page, count("*").alias("n")).where(
        "n > 1"
    )
    originals = duplicates.selectExpr(
        "sum", "last.key AS last_key", "last.url AS last_url"
    )
    return pages.join(broadcast_if_small(originals), "sum", "left").selectExpr(
        *_SORT_COLUMNS,
        "length(payload) AS n_bytes",
        "unhex(sha1(payload)) AS sha1",
        "IF(last_key != key, struct(last_key AS key, last_url AS url), NULL) AS original",
        "IF(last_key != key, X'', payload) AS payload",
    )


def _write_segments(records: DataFrame, segment_dir: str, date: str) -> DataFrame:
    """Compress each sorted partition into a uniquely named segment and return record offsets."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), segment, key = (
            _resolve_filesystem(segment_dir),
            uuid.uuid4().hex,
            None,
        )
        fs.create_dir(root)
        with fs.open_output_stream(
            f"{root}/{segment}", buffer_size=_BATCH_BYTES
        ) as file:
            for batch in batches:
                offsets = []
                for page in batch.to_pylist():
                    if page["key"] != key:
                        key, start = page["key"], file.tell()
                        end = start + file.write(build_page_record(page, date))
                        offsets.append(
                            {"segment": segment, "key": key, "start": start, "end": end}
                        )
                if offsets:
                    yield pa.RecordBatch.from_pylist(offsets)

    sorted_records = records.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
        *_SORT_COLUMNS
    )
    offsets = sorted_records.mapInArrow(
        write_partition, "segment string, key binary, start bigint, end bigint"
    )
    return offsets.withColumn("range", spark_partition_id())


def _plan_shard_slices(offsets: DataFrame, file_bytes: int) -> DataFrame:
    """Compute the segment byte ranges that make up each ``shard``, with one partition per shard."""
    sizes = dict(sorted(offsets.groupBy("range").agg(F.max("end")).collect()))
    base_offsets = list(zip(sizes, accumulate(sizes.values(), initial=0)))
    base_offsets = create_small_df(
        offsets.sparkSession, base_offsets, "range int, before bigint"
    )
    shard = expr(f"int((before + start) DIV {file_bytes}) AS shard")
    agg_exprs = (
        "min(start) start",
        "max(end) end",
        "min_by(key, start) key",
        "count(*) n_pages",
    )
    slices = offsets.join(broadcast(base_offsets), "range").groupBy(
        shard, "range", "segment"
    )
    n_shards = count_partitions_needed(sum(sizes.values()), file_bytes)
    return slices.agg(*map(expr, agg_exprs)).repartitionById(n_shards, "shard")


class _ChecksumStream:
    """A stream wrapper that computes a SHA-256 checksum of the bytes read or written."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.sha256 = hashlib.sha256()

    def read(self, n_bytes: int) -> bytes:
        self.sha256.update(data := self._stream.read(n_bytes))
        return data

    def write(self, data: bytes) -> None:
        self.sha256.update(data)
        self._stream.write(data)


def _write_file(
    slices: pa.Table, segment_dir: str, archive_dir: str, date: str
) -> pa.Table:
    """Write a shard to a temporary path, rename it into place and return its manifest entry."""
    slices = slices.sort_by("range").to_pylist()
    (fs, root), name = (
        _resolve_filesystem(archive_dir),
        f"pages-{slices[0]['shard']:08d}.warc.gz",
    )
    temp_path = f"{root}/_pending/{name}-{uuid.uuid4().hex}"
    fs.create_dir(f"{root}/_pending")
    with fs.open_output_stream(temp_path, compression=None) as file:
        stream = _ChecksumStream(file)
        stream.write(build_warcinfo_record(name, slices[0]["key"], date))
        for data in _read_slices(slices, segment_dir):
            stream.write(data)
        stats = {
            "n_pages": sum(part["n_pages"] for part in slices),
            "n_bytes": file.tell(),
        }
    fs.move(temp_path, f"{root}/{name}")
    return pa.Table.from_pylist(
        [{"file": name, **stats, "sha256": stream.sha256.hexdigest()}]
    )


def _read_slices(slices: list[dict], segment_dir: str) -> Iterator[bytes]:
    fs, root = _resolve_filesystem(segment_dir)
    for part in slices:
        with fs.open_input_file(f"{root}/{part['segment']}") as file:
            for start in range(part["start"], part["end"], _BATCH_BYTES):
                yield file.read_at(min(_BATCH_BYTES, part["end"] - start), start)


def _read_file(archive_dir: str, manifest_entry: dict) -> Iterator[dict]:
    fs, root = _resolve_filesystem(archive_dir)
    with fs.open_input_stream(
        f"{root}/{manifest_entry['file']}", compression=None
    ) as file:
        stream = _ChecksumStream(file)
        yield from read_pages(stream)
    if stream.sha256.hexdigest() != manifest_entry["sha256"]:
        raise ValueError(f"{manifest_entry['file']} differs from the manifest")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style directory URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
