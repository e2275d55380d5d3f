"""Tests for tokenization, bin completion and the document-to-sequence round trip."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import chain, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from auditlake.llm import packing, plans
from auditlake.llm.bin_completion import best_fit_decreasing, complete_bins
from auditlake.llm.tokenizing import Encoder, merge_ranks
from auditlake.session import stage
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import records

FRAGMENTS = [*"ab Z7.,'é\n\t\r\x0b\x1c\x85  　—🔒", "  ", "'s", "'ll", "<|endoftext|>"]


def tokenizer_path(name=plans.TOKENIZER_FILE):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of tokenizer files.", pytrace=False
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer_and_encoder(name=plans.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    tokenizer_json = Path(tokenizer_path(name)).read_text("utf-8")
    return tokenizer, Encoder(tokenizer_json, merge_ranks(tokenizer_json))


def reference_chunks(rows, max_length):
    for doc_id, text, *_ in rows:
        ids = [
            *tokenizer_and_encoder()[0]
            .encode(text or "", add_special_tokens=False)
            .ids,
            0,
        ]
        boundaries = [0, *reversed(range(len(ids), 0, -max_length))]
        for chunk_index, (start, end) in enumerate(pairwise(boundaries)):
            yield doc_id, chunk_index, start, tuple(ids[start:end])


def assert_contiguous(chunks, max_length):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= max_length
    return sequence_lengths


def optimal_bin_count(sizes, capacity):
    """Return the minimum bin count, using bitmask DP to minimize (bin count, last bin's load)."""
    best = [(0, capacity)]
    for subset in range(1, 2 ** len(sizes)):
        members = [n for n in range(len(sizes)) if subset >> n & 1]
        options = [(*best[subset ^ 1 << n], sizes[n]) for n in members]
        best.append(
            min((b, x + s) if x + s <= capacity else (b + 1, s) for b, x, s in options)
        )
    return best[-1][0]


@pytest.mark.parametrize("name", [plans.TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    tokenizer, encoder = tokenizer_and_encoder(name)
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_encoding_matches_reference_tokenizer_across_unicode():
    tokenizer, encoder = tokenizer_and_encoder()
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x32400, 7),
    ]
    text = "".join(
        f"{chr(code_point)}'s {chr(code_point)}" for code_point in code_points
    )
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_completed_search_is_optimal_and_sometimes_beats_best_fit():
    rng, improved_count = random.Random(0), 0
    for _ in range(400):
        low, high = rng.choice([(1, 30), (6, 15), (4, 20)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(0, 10))]
        bins = complete_bins(sizes, 30, max_steps=10**6)
        assert sorted(chain(*bins)) == sorted(sizes) and all(
            sum(items) <= 30 for items in bins
        )
        assert len(bins) == optimal_bin_count(sizes, 30)
        improved_count += len(bins) < len(best_fit_decreasing(sizes, 30))
    assert improved_count > 3


@pytest.mark.parametrize(
    "sizes", [[1] * 9000 + [1500] * 3, [700, 690, 680, 660, 650] * 900]
)
@pytest.mark.parametrize("max_steps", [0, 20_000])
def test_step_limited_search_packs_all_items(sizes, max_steps):
    bins = complete_bins(sizes, 2048, max_steps)
    assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 2048
    assert len(bins) <= len(best_fit_decreasing(sizes, 2048))


def test_packs_each_token_once_for_edge_case_rows(spark, as_if_large):
    rows = [*EDGE_CASE_ROWS, (40, " a" * 255), (41, " a" * 256), (42, " a" * 511)]
    packed = packing.pack_documents(
        make_corpus(spark, rows), tokenizer_path(), 0, 256, pool_pieces=50
    )
    chunks = records(packed)
    expected = Counter(reference_chunks(rows, 256))
    actual = Counter(
        (c["doc_id"], c["piece"], c["start"], tuple(c["ids"])) for c in chunks
    )
    assert actual == expected
    assert_contiguous(chunks, 256)
    unpacked = Counter()
    for sequence in records(packing.sequences(packed)):
        ids = iter(sequence["ids"])
        for doc_id, length in zip(sequence["doc_ids"], sequence["lengths"]):
            unpacked[doc_id, tuple(next(ids) for _ in range(length))] += 1
    assert unpacked == Counter((chunk[0], chunk[3]) for chunk in expected.elements())


@pytest.mark.parametrize("as_stored", [False, True])
def test_sequences_preserve_document_order_across_pools(spark, as_stored):
    docs = stage(make_corpus(spark, [generate_text(n, 1 + n // 4) for n in range(120)]))
    docs = docs.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id")
    docs = stage(docs) if as_stored else docs
    packed = packing.pack_documents(
        docs, tokenizer_path(), 0, 256, pool_pieces=20, as_stored=as_stored
    )
    pool_ids = [
        chunk["doc_id"] // 20 for chunk in records(packed.orderBy("sequence_id"))
    ]
    assert pool_ids == [n // 20 for n in range(120)]


def test_preserves_file_order_when_part_numbers_exceed_five_digits(spark, tmp_path):
    part_numbers = [7, 20_000, 99_999, 100_000, 1_000_000]
    for part_number in part_numbers:
        docs = pa.table({"doc_id": [part_number], "text": [generate_text(part_number)]})
        pq.write_table(docs, tmp_path / f"part-{part_number:05}-c000.parquet")
    docs = spark.read.parquet(str(tmp_path))
    packed = packing.pack_documents(
        docs, tokenizer_path(), 0, pool_pieces=1, as_stored=True
    )
    assert [
        chunk["doc_id"] for chunk in records(packed.orderBy("sequence_id"))
    ] == part_numbers


def test_empty_input_produces_no_sequences(spark):
    assert (
        packing.pack_documents(make_corpus(spark, []), tokenizer_path(), 0).count() == 0
    )


def test_plan_is_within_one_sequence_of_lower_bound(spark, sample_dir):
    docs = records(plans.read_table(spark, sample_dir, "documents"))
    expected = {
        (*chunk_key, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *chunk_key, ids in reference_chunks(
            [(doc["doc_id"], doc["text"]) for doc in docs], 2048
        )
    }
    chunks = records(plans.packed_sequences(spark, sample_dir))
    assert sorted(tuple(chunk.values())[:5] for chunk in chunks) == sorted(expected)
    sequence_lengths = assert_contiguous(chunks, 2048)
    assert len(sequence_lengths) <= -(-sum(sequence_lengths.values()) // 2048) + 1
