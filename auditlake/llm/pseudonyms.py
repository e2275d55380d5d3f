"""Replace PII with format-preserving pseudonyms.

Card numbers, IBANs, social security numbers, phone numbers, IPv4 and email addresses and dates
are validated and then permuted by a keyed Feistel network. The mapping is one-to-one and
consistent across documents, and needs no lookup table or shuffle. Values that fail validation
are left unchanged.

Anyone with the key can reverse the mapping. As with any permutation, a value may map to itself by
chance: about one of the 73,000 dates does. Null and empty texts pass through with no spans. Rows
are independent, so null ids, duplicate rows and empty tables need no special handling.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.feistel import permute
from auditlake.llm.personal_formats import FORMATS, Format, Permute

KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))
MIN_KEY_BYTES = 16

_RESULT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, length: int>>"
)
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]
)

# Every supported PII value is on a single line and contains a digit or an at sign.
_PII_TRIGGER = re.compile(r"[0-9@].*")
_MAX_LOOKBACK_CHARS = 64


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Pseudonymize the `text` column of `docs`, leaving all other columns unchanged."""
    return docs.withColumn("text", with_pseudonyms(docs["text"], key, kinds)["text"])


def with_pseudonyms(
    text: Column, key: bytes, kinds: Collection[str] = KINDS, restore: bool = False
) -> Column:
    """Return a struct of the new `text` and its pseudonym `spans` (zero-based character offsets).

    Set `restore` to map pseudonyms back to their original values. Restored dates use the standard
    zero-padding for their format.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"The key needs at least {MIN_KEY_BYTES} bytes.")
    if unknown := set(kinds) - set(KINDS):
        raise ValueError(f"Unknown kinds {sorted(unknown)}; there are {KINDS}.")
    formats = [fmt for fmt in FORMATS if fmt.kind in kinds]
    keyed_permute = partial(permute, key, inverse=restore)

    @F.arrow_udf(_RESULT_SCHEMA)
    def rewrite(texts: pa.Array) -> pa.Array:
        results = (
            replace_values(text.as_py(), formats, keyed_permute) for text in texts
        )
        result_type = pa.struct(
            [("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))]
        )
        return pa.array(results, result_type, size=len(texts))

    return rewrite(F.make_valid_utf8(text))


def replace_values(
    text: str | None, formats: Sequence[Format], keyed_permute: Permute
) -> tuple[str | None, list[tuple[str, int, int]]]:
    """Return `text` with its PII replaced, and the (kind, start, length) of each replacement."""
    if text is None:
        return None, []
    parts, spans, prev_end, shift = [], [], 0, 0
    for start, end, kind, pseudonym in _find_replacements(text, formats, keyed_permute):
        parts += text[prev_end:start], pseudonym
        spans.append((kind, start + shift, len(pseudonym)))
        prev_end = end
        shift = shift + len(pseudonym) - (end - start)
    return "".join([*parts, text[prev_end:]]), spans


def _find_replacements(
    text: str, formats: Sequence[Format], keyed_permute: Permute
) -> Iterator[tuple[int, int, str, str]]:
    """Yield (start, end, kind, pseudonym) for each valid, non-overlapping match, in text order."""
    is_matched, window_end = bytearray(len(text)), 0
    for trigger in _PII_TRIGGER.finditer(text):
        replacements = []
        window_start = max(window_end, trigger.start() - _MAX_LOOKBACK_CHARS)
        window_end = trigger.end()
        for fmt in formats:
            position = window_start
            while match := fmt.pattern.search(text, position, window_end):
                start, end = match.span()
                position = start + 1
                if not any(is_matched[start:end]) and (
                    pseudonym := fmt.rewrite(match, keyed_permute)
                ):
                    is_matched[start:end], position = b"\1" * (end - start), end
                    replacements.append((start, end, fmt.kind, pseudonym))
        yield from sorted(replacements)
