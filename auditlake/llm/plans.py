"""Predefined corpus jobs over a directory with `documents`, `labels`, `embeddings` and `pages`.

Each job applies one operator to a full table with fixed parameters and returns row-level results.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.times import utc_now
from auditlake.llm import curriculum, exact_dedup, packing, simhash, voronoi, warc
from auditlake.llm.context_tree import bits_per_byte, context_tree
from auditlake.llm.documents import assign_fold
from auditlake.llm.keyed_models import score_texts, fit_unigram_baseline
from auditlake.llm.pseudonyms import with_pseudonyms
from auditlake.llm.quality import fit_quality, quality_score
from auditlake.llm.toxicity import ClassifierChain, fit_toxicity
from auditlake.session import configure, scratch_folder
from auditlake.sources.tables import repartition_if_small

KEY_SETTING = "spark.auditlake.pseudonymSecret"
# This key is public and provides no security. It only allows trial runs before a key is configured.
TRIAL_KEY = "a public key for trial runs"

TOKENIZER_FILE = "byte_bpe_50k.json"
END_TOKEN = 0

QUALITY_THRESHOLD = 0.3
TOXIC_THRESHOLD = 0.5

SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.5, 2.0, 2.5))
"""Weights at the start, middle and end of training. Their means are 3, 1 and 2."""


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with context-tree weighting and a unigram baseline, holding out 1/7."""
    docs = read_repartitioned(spark, data_dir, "documents")
    held_out = assign_fold(7).eqNullSafe(2)
    unigram_model, train_tokens = fit_unigram_baseline(docs, ~held_out)
    return score_texts(
        docs, words=unigram_model, tree=context_tree(docs, ~held_out)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("words.keys").alias("n_tokens"),
        F.col("words.known").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.col("words.log10_p").alias("base_score"),
        F.col("tree.log10_p").alias("score"),
        bits_per_byte("tree"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same whitespace-normalized text."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences, returning one row per piece."""
    return build_sequence_layout(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with gradient-boosted trees, holding out 1/5 of the labels."""
    docs = read_repartitioned(spark, data_dir, "documents")
    held_out = assign_fold(5).eqNullSafe(0)
    forest = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), quality_score(forest).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and its probabilities from the classifier chain."""
    chain = fit_toxicity_chain(spark, data_dir)
    docs = read_repartitioned(spark, data_dir, "documents")
    return docs.select("doc_id", chain.probabilities().alias("chances")).select(
        "doc_id",
        (F.col("chances.toxic") > TOXIC_THRESHOLD).alias("toxic"),
        F.col("chances.toxic").alias("toxic_score"),
        F.col("chances.spam").alias("spam_score"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's first id (Hamming distance <= 2)."""
    marked = simhash.mark_near_duplicates(
        read_repartitioned(spark, data_dir, "documents")
    )
    return marked.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding itself."""
    vector = voronoi.quantize(F.col("embedding"), 256).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return voronoi.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents in training order, with the curriculum's word allocation for each."""
    return build_training_mix(
        read_repartitioned(spark, data_dir, "documents")
    ).allotments()


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, along with the replacement spans."""
    key = spark.conf.get(KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        warnings.warn(
            f"Anyone can undo these pseudonyms until {KEY_SETTING} is set.",
            stacklevel=2,
        )
    docs = read_repartitioned(spark, data_dir, "documents")
    result = with_pseudonyms(F.col("text"), key.encode()).alias("result")
    pseudonymized = docs.select("doc_id", result).select("doc_id", "result.*")
    return pseudonymized.withColumn("n_replaced", F.size("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive and read back each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive = warc.write_archive(pages, scratch_folder(spark, "archive"), utc_now())
    return archive.records(with_payloads=False).drop("record_id")


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on `labels`: first spam (defined as low quality), then toxic."""
    labels = read_table(spark, data_dir, "labels")
    categories = labels.selectExpr("doc_id", "1 - quality AS spam", "toxic")
    return fit_toxicity(
        read_repartitioned(spark, data_dir, "documents"), categories, ["spam", "toxic"]
    )


def build_training_mix(docs: DataFrame) -> curriculum.Mix:
    """Build a mix of 1.5 times the corpus size using `SCHEDULES`, capped at two epochs."""
    schedules = curriculum.assign_schedules_round_robin(docs, SCHEDULES)
    return curriculum.mix_sources(docs, schedules, volume=1.5, max_epochs=2)


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `docs` in file order, omitting token ids. The directory defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    path = os.path.join(tokenizer_dir, TOKENIZER_FILE)
    return packing.pack_documents(docs, path, END_TOKEN, with_ids=False, as_stored=True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(_table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it across all cores if it has only a few small files."""
    return repartition_if_small(
        read_table(spark, data_dir, name), _table_path(data_dir, name)
    )


def _table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
