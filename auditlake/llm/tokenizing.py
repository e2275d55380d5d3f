"""Fast batch encoding that produces the same token ids as the `tokenizers` library.

A standard byte-level BPE encodes each word independently, so each batch is split into words and
each distinct word is encoded once, using `tiktoken` with the tokenizer's own vocabulary. Other
tokenizer types, and words on which the two libraries might disagree, fall back to `tokenizers`.
"""

from __future__ import annotations

import json
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from auditlake.llm.batches import utf8_bytes

# The byte-level pre-tokenization regex, and the bytes that map to themselves in the vocabulary.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_LONGEST_PLAIN_WORD = 1000
_DIVIDER, _DIVIDER_ID = "\0", 2**32 - 1


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_SPACE = _byte_set(string.whitespace.encode())
_IS_LETTER = _byte_set(string.ascii_letters.encode())
_IS_PUNCTUATION = _byte_set(string.punctuation.encode())
# Covers the leading UTF-8 byte of every Unicode whitespace character.
_MAY_START_SPACE = _byte_set(bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]))


def merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, or return None if the tokenizer does not merge by id.

    Merging to the lowest id first reproduces a standard byte-level BPE whose ids are in merge
    order, provided that applying the merges to each token's bytes yields that token.
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_standard_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, options))
        and all(token["special"] for token in config["added_tokens"])
    )
    if not is_standard_bpe:
        return None
    remapped = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    char_to_byte = {chr(b): b for b in _VISIBLE_BYTES} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    is_valid_vocab = (
        merged == sorted(set(merged), key=vocab.get)
        and char_to_byte.keys() <= vocab.keys()
    )
    if not is_valid_vocab or any(len(tokenize(token)) > 1 for token in merged):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in (*char_to_byte, *merged)
    }


class Encoder:
    """Batch encoder for `tokenizer_json`, where `ranks` is `merge_ranks(tokenizer_json)`.

    No special tokens are added, and special token strings in the input are encoded as plain text.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None):
        self._definition = tokenizer_json
        self._by_rank = ranks and tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_DIVIDER: _DIVIDER_ID},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets that delimit each text."""
        data, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_rank:
            _mark_word_edges(data, is_boundary)
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        words = words.dictionary_encode()
        id_bytes, id_offsets = utf8_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(np.uint32),
            id_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as a binary value of packed 32-bit integers."""
        # Recently added Unicode characters, which the libraries may classify differently, do not
        # count as printable and so use the fallback.
        use_tiktoken = np.array(pc.utf8_is_printable(pc.ascii_trim_whitespace(words)))
        use_tiktoken &= np.array(pc.binary_length(words)) <= _LONGEST_PLAIN_WORD * bool(
            self._by_rank
        )
        fallback_ids = (
            np.array(
                self._tokenizer.encode(word, add_special_tokens=False).ids, "u4"
            ).tobytes()
            for word in words.filter(~use_tiktoken).to_pylist()
        )
        parts = [pa.array(fallback_ids, pa.large_binary())]
        if use_tiktoken.any():
            parts.append(self._merge_by_rank(words.filter(use_tiktoken)))
        return pa.concat_arrays(parts).take(
            np.argsort(use_tiktoken, stable=True).argsort(stable=True)
        )

    def _merge_by_rank(self, words: pa.Array) -> pa.Array:
        """Encode all `words` in one call, delimited by a special token that no word can contain."""
        text = _DIVIDER.join(["", *words.to_numpy(zero_copy_only=False), ""])
        ids = self._by_rank.encode_to_numpy(text, allowed_special="all")
        delimiters = np.flatnonzero(ids == _DIVIDER_ID)
        buffers = 4 * (delimiters - np.arange(len(delimiters))), np.delete(
            ids, delimiters
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer


def _mark_word_edges(data: np.ndarray, is_boundary: np.ndarray) -> None:
    """Set `is_boundary` where byte-level pre-tokenization splits regardless of context.

    It always splits before the last character of a non-trailing whitespace run, after that
    character unless it is a plain space, and between a letter and punctuation.
    """
    current, following = data[:-1], data[1:]
    is_run_end = (
        _IS_SPACE.take(current) & ~_MAY_START_SPACE.take(following) & ~is_boundary[1:-1]
    )
    is_boundary[:-2] |= is_run_end
    is_boundary[1:-1] |= is_run_end & (current != ord(" "))
    is_boundary[1:-1] |= _IS_LETTER.take(current) & _IS_PUNCTUATION.take(following)
