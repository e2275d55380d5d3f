"""Read and write web archives as seekable Zstandard bundles of WARC records.

Each task writes its own bundles, with records grouped into frames of about a megabyte. A Parquet
index maps each record id to its bundle, frame and offset within that frame. Spark commits the
index, and readers locate bundles only through it, so orphaned files from failed or retried tasks
are never read. Bundles are accessed with `pyarrow.fs`, so Spark and Arrow must both be able to
reach the directory at the same path, such as on a shared mount or HDFS.

Null `html` is written as an empty payload, and a null or empty `url` as about:blank. A page with a
null id is written as a response that no revisit refers to. Duplicate rows produce duplicate
records. Empty input produces an archive with no bundles.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import attrgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from auditlake.llm.batches import rebatch_by_size
from auditlake.llm.seekable import SeekableReader, SeekableWriter
from auditlake.llm.warc_records import RECORD_SCHEMA, Page, format_record, parse_records
from auditlake.operators.joins import join_lookup
from auditlake.session import stage, task_count
from auditlake.sources.files import Folder

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)

_FRAMES_PER_READ = 16


@dataclass(frozen=True)
class BundleConfig:
    """Frame and bundle rollover sizes, and the compression level. Records never span frames."""

    frame_bytes: int = 2**20
    bundle_bytes: int = 2**30
    level: int = 3


@dataclass(frozen=True)
class Archive:
    """Reader for the archive in `folder`, which must be an absolute path or a URI."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Read the record index. Offsets are relative to the start of the decompressed frame."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def records(self, with_payloads: bool = True) -> DataFrame:
        """Parse and verify all records, splitting each bundle's frames across tasks.

        If `with_payloads` is False, payloads are still verified but never leave the worker.
        """
        frames = self.index().groupBy("bundle", "frame")
        frame_extents = frames.agg(
            F.lit(0).alias("offset"), F.sum("length").alias("length")
        )
        return self._read(frame_extents, with_payloads)

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Look up records by `record_id`, reading only the frames that contain them."""
        return self._read(
            self.index().join(record_ids.select("record_id"), "record_id", "left_semi")
        )

    def pages(self) -> DataFrame:
        """Return `page_id`, `url` and `html` per record, resolving revisits to their payloads."""
        records = self.records().select(
            "page_id", "url", "refers_to", "payload_digest", "payload"
        )
        responses = records.where("refers_to IS NULL")
        revisits = stage(records.where("refers_to IS NOT NULL").drop("payload"))
        join_keys = ["refers_to", "payload_digest"]
        originals = responses.selectExpr(
            "page_id AS refers_to", "payload_digest", "payload"
        )
        originals = originals.join(revisits, join_keys, "left_semi").dropDuplicates(
            join_keys
        )
        resolved = responses.unionByName(
            join_lookup(revisits, originals, join_keys, "inner")
        )
        return resolved.selectExpr("page_id", "url", "CAST(payload AS string) AS html")

    def _read(self, extents: DataFrame, with_payloads: bool = True) -> DataFrame:
        schema = StructType.fromDDL(RECORD_SCHEMA)
        schema = StructType([f for f in schema if with_payloads or f.name != "payload"])
        path = self.folder
        arrow_schema = to_arrow_schema(schema)
        get_fields = attrgetter(*schema.names)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = _resolve_file_system(path)
            for bundle, bundle_extents in groupby(
                _iter_rows(batches), lambda extent: extent[0]
            ):
                with fs.open_input_file(f"{root}/bundles/{bundle}") as file:
                    reader = SeekableReader(file)
                    for frame, frame_extents in groupby(
                        bundle_extents, lambda extent: extent[1]
                    ):
                        content = reader.frame(frame)
                        chunks = (
                            content[start : start + size]
                            for *_, start, size in frame_extents
                        )
                        records = chain.from_iterable(map(parse_records, chunks))
                        yield _to_record_batch(map(get_fields, records), arrow_schema)

        # Each small extent row expands to megabytes, so partitions must not be coalesced by size.
        return (
            extents.select("bundle", "frame", "offset", "length")
            .repartition(
                task_count(self.spark),
                "bundle",
                F.expr(f"frame div {_FRAMES_PER_READ}"),
            )
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(read_partition, schema)
        )


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    bundling: BundleConfig = BundleConfig(),
) -> Archive:
    """Write one WARC record per row of `pages`, which needs `page_id`, `url` and `html` columns.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id stores
    the payload and the others become revisit records. `path` must not already contain an archive.
    """
    path = Folder(pages.sparkSession, path).uri
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_file_system(path)
        rows = map(Page._make, _iter_rows(rebatch_by_size(batches, "payload")))
        frames = _build_frames(rows, date, bundling.frame_bytes)
        for first_frame in frames:
            bundle = f"{uuid.uuid4().hex}.warc.zst"
            fs.create_dir(f"{root}/bundles")
            with fs.open_output_stream(
                f"{root}/bundles/{bundle}", compression=None
            ) as file:
                writer = SeekableWriter(file, bundling.level)
                for content, extents in chain([first_frame], frames):
                    frame = writer.add_frame(content)
                    yield _to_record_batch(
                        ((*ids, bundle, frame, *span) for ids, span in extents), schema
                    )
                    if writer.size >= bundling.bundle_bytes:
                        break
                writer.finish()

    index = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        write_partition, INDEX_SCHEMA
    )
    index.write.parquet(f"{path}/index")
    return Archive(pages.sparkSession, path)


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the `Page` columns, with each duplicate payload referring to its original page.

    Originals are selected by digest, which keeps payloads out of the aggregation.
    """
    pages = pages.selectExpr(
        "CAST(page_id AS long)", "url", "CAST(coalesce(html, '') AS binary) AS payload"
    ).withColumn("digest", F.sha2("payload", 256))
    is_eligible = F.col("page_id").isNotNull() & (
        F.length("payload") >= min_revisit_bytes
    )
    digests = stage(pages.where(is_eligible).drop("payload"))
    originals = digests.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"),
        F.max("page_id").alias("last_id"),
    )
    revisits = stage(
        join_lookup(
            digests, originals.where("last_id > original.page_id"), ["digest"], "inner"
        )
        .where("page_id > original.page_id")
        .select("page_id", "digest", "original")
        .distinct()
    )
    columns = ("page_id", "url", "payload", "original.*")
    return (
        pages.join(revisits, ["page_id", "digest"], "left")
        .select(*columns)
        .toDF(*Page._fields)
    )


def _build_frames(
    pages: Iterable[Page], date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list]]:
    """Yield each frame's uncompressed content with the ids and (offset, length) of its records."""
    content, extents = bytearray(), []
    for page in pages:
        record_id, record = format_record(page, date)
        extents.append(((record_id, page.page_id), (len(content), len(record))))
        content += record
        if len(content) >= frame_bytes:
            yield content, extents
            content, extents = bytearray(), []
    if extents:
        yield content, extents


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped Hadoop path or URI to an Arrow file system and path."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema=schema)
