"""Pack tokenized documents into as few training sequences as possible.

Only documents longer than a sequence are split: the first piece holds the remainder and the rest
are full sequences. Pieces are partitioned into equal-sized pools in document order, and each pool
is packed by bin completion. This bounds memory regardless of how many pieces share a length, and
preserves the input order (such as a curriculum) at pool granularity.

Null text is treated as empty, and an empty document yields only its end token. Duplicate rows and
rows with a null id are packed like any other. Empty input produces an empty result.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditlake.llm.batches import rebatch_by_size, lengths_to_offsets
from auditlake.llm.bin_completion import complete_bins
from auditlake.llm.documents import clean_text
from auditlake.llm.tokenizing import Encoder, merge_ranks
from auditlake.operators.ordering import with_running_aggregates, row_number
from auditlake.session import stage, task_count

SEQUENCE_TOKENS = 2048

POOL_PIECES = 16_384
"""Maximum number of pieces per pool. Each pool may add one partially filled sequence."""

STEPS_PER_PIECE = 10
"""Search budget for improving a pool's packing, in steps per piece."""


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_token: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
    pool_pieces: int = POOL_PIECES,
    as_stored: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_token`, and return one row per packed piece.

    Each row has `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`,
    `ids_crc32` (over little-endian 32-bit ids), `ids` (if `with_ids` is set), `sequence_id` and
    the `offset` within that sequence. Executors do not need the file at `tokenizer_path`.

    Pools follow the order of `docs`. Spark does not read files in the order it wrote them, so
    set `as_stored` for a sorted table that has been read back from storage.
    """
    order_key = _row_order_key(docs, as_stored).alias("place")
    texts = docs.select(F.col("doc_id").cast("long"), clean_text(), order_key)
    pieces = _tokenize_and_split(
        texts, tokenizer_path, end_token, sequence_tokens, with_ids
    )
    return _pack_pieces(stage(pieces), sequence_tokens, pool_pieces)


def sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with `ids`, `doc_ids` and `lengths`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    grouped = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return grouped.selectExpr(
        "sequence_id",
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def _tokenize_and_split(
    texts: DataFrame,
    tokenizer_path: str,
    end_token: int,
    sequence_tokens: int,
    with_ids: bool,
) -> DataFrame:
    definition = Path(tokenizer_path).read_text("utf-8")
    tokenizer = texts.sparkSession.sparkContext.broadcast(
        (definition, merge_ranks(definition))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_size(batches):
            encoder = encoder or Encoder(*tokenizer.value)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_token).astype("<u4", copy=False)
            pieces = _build_piece_batch(
                batch, ids, np.diff(offsets) + 1, sequence_tokens
            )
            yield pieces if with_ids else pieces.drop_columns("ids")

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, "
    schema += "place struct<file: string, row: long>"
    return texts.mapInArrow(
        tokenize_batches, f"{schema}, ids array<int>" if with_ids else schema
    )


def _pack_pieces(
    pieces: DataFrame, sequence_tokens: int, pool_pieces: int
) -> DataFrame:
    """Add `sequence_id` and `offset` to staged `pieces`. Ids increase across pools, with gaps."""
    piece_count = pieces.count()
    pool_count = -(-piece_count // pool_pieces)
    pool_size = -(-piece_count // pool_count) if pool_count else 1
    ranked = with_running_aggregates(
        pieces, [], ["place", "piece"], row_count=piece_count, rank=row_number()
    )
    pooled = ranked.withColumn(
        "first_id", F.expr(f"(rank - 1) div {pool_size} * {pool_size}")
    )
    schema = StructType([field for field in pieces.schema if field.name != "place"])
    schema.add("sequence_id", "long").add("offset", "long")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("rank")
        sequence_indices, offsets = _assign_sequences(
            pool["length"].to_pylist(), sequence_tokens
        )
        return (
            pool.drop_columns(["rank", "first_id"])
            .append_column(
                "sequence_id", [pool["first_id"].to_numpy() + sequence_indices]
            )
            .append_column("offset", [offsets])
        )

    # Pieces are small but slow to pack, so partitions must not be coalesced by size.
    num_partitions = min(pool_count, task_count(pieces.sparkSession))
    repartitioned = pooled.drop("place").repartition(max(num_partitions, 1), "first_id")
    return repartitioned.groupBy("first_id").applyInArrow(pack_pool, schema)


def _row_order_key(docs: DataFrame, as_stored: bool) -> Column:
    """Build a sort key: file order if `as_stored` and file metadata exists, else input order."""
    if as_stored:
        with suppress(AnalysisException):
            metadata = docs.metadataColumn("_metadata")
            file_path = _pad_part_number(metadata["file_path"])
            order_key = F.struct(
                file_path.alias("file"), metadata["row_index"].alias("row")
            )
            docs.select(order_key)
            return order_key
    return F.struct(
        F.lit("").alias("file"), F.monotonically_increasing_id().alias("row")
    )


def _pad_part_number(path: Column) -> Column:
    """Zero-pad part numbers. Spark pads to only five digits, so 100000 would sort before 20000."""
    padded = F.replace(path, F.lit("/part-"), F.lit("/part-00000"))
    return F.regexp_replace(padded, r"/part-0+(?=\d{10})", "/part-")


def _build_piece_batch(
    docs: pa.RecordBatch, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    piece_lengths = np.where(
        piece_indices == 0, (doc_lengths[doc_indices] - 1) % max_length + 1, max_length
    )
    offsets = lengths_to_offsets(piece_lengths)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_indices],
            "length": piece_lengths,
            "ids_crc32": [
                zlib.crc32(ids[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ],
            "place": docs["place"].take(doc_indices),
            "ids": pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.view(np.int32)
            ),
        }
    )


def _assign_sequences(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and offset, with sequences ordered by earliest piece."""
    pieces_by_length = defaultdict(list)
    for piece, length in enumerate(lengths):
        pieces_by_length[length].append(piece)
    bins = complete_bins(lengths, capacity, STEPS_PER_PIECE * len(lengths))
    sequence_pieces = sorted(
        sorted(pieces_by_length[length].pop() for length in sizes) for sizes in bins
    )
    sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    for sequence_index, pieces in enumerate(sequence_pieces):
        for piece, offset in zip(
            pieces, accumulate((lengths[p] for p in pieces), initial=0)
        ):
            sequence_indices[piece], offsets[piece] = sequence_index, offset
    return sequence_indices, offsets
