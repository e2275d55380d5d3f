"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa

from tests.support import records

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """identity group first size count key row rows length word mask fingerprint node
    position positions score labels terms rank piece place learn keep_id text_sha256""".split()


def generate_text(seed, num_words=40):
    rng = random.Random(seed)
    syllables = "ka lo mi tu re san vo bé"
    return " ".join(
        "".join(rng.choices(syllables.split(), k=2)) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, "Same text\there", "a"),
    (2, "Same  text\r\n here", "b"),
    (3, None, None),
    (4, "", "a"),
    (5, " \n\x0b", "a"),
    (6, "a repeated row", "b"),
    (6, "a repeated row", "b"),
    (7, "one id", "b"),
    (7, "but another text altogether", "b"),
    (None, "Same text here", "a"),
    (None, "nobody named this one", None),
    (-(2**63), "É é \x00 🔒 \x1c", "é"),
    (2**63 - 1, generate_text(0, 30_000), "a"),
    (8, "x" * 70_000, "b"),
]


def make_corpus(spark, rows):
    """Build a corpus from texts or ID-first tuples, adding columns that clash with internal ones."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).repartition(3).selectExpr("*", *extra_columns)


def make_skewed_corpus(spark, num_duplicates):
    """Build ten distinct documents and `num_duplicates` identical null-ID rows in 8 partitions."""
    return spark.range(num_duplicates + 10, numPartitions=8).selectExpr(
        "if(id < 10, id, NULL) AS doc_id",
        "concat('text ', least(id, 10)) AS text",
        "'a' AS source",
    )


def count_rows_per_task(df):
    """Return the output row count of each task in the DataFrame's final stage."""

    def count_rows(batches):
        yield pa.record_batch({"rows": [sum(map(len, batches))]})

    return [row["rows"] for row in df.mapInArrow(count_rows, "rows long").collect()]


def collect_tuples(df, *columns):
    """Collect `columns` (default: all) as tuples, sorted to be independent of partitioning."""
    return sort_rows(
        tuple(row.values()) for row in records(df.select(*columns or ["*"]))
    )


def sort_rows(rows):
    return sorted(rows, key=repr)


def split_words(text):
    return WORD.findall((text or "").translate(ASCII_LOWER))
