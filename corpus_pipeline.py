"""From raw documents to packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns. Null text is treated as empty, and every stage
accepts duplicate rows, null IDs and empty input.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--work-dir WORK_DIR]
"""

from __future__ import annotations

import argparse
import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from auditlake.llm import exact_dedup, plans, simhash, toxicity
from auditlake.session import build_session, configure, scratch_folder, staging
from auditlake.sources.files import Folder

logger = logging.getLogger(__name__)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in `sf_dir`."""
    chain = plans.fit_toxicity_chain(spark, sf_dir)
    return toxicity.drop_toxic(docs, chain, ["toxic"], plans.TOXIC_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest ID in each group."""
    configure(spark)
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each cluster connected by SimHash Hamming distance <= 2."""
    configure(spark)
    return simhash.drop_near_copies(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the mix in training order. A document sampled twice yields two rows with its ID."""
    configure(spark)
    return plans.build_training_mix(docs).in_training_order()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row. Sequence IDs follow the training order."""
    configure(spark)
    return plans.build_sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing each output as Parquet for the next stage to read.

    Outputs go to `work_dir`, which defaults to a new directory in shared storage. A completed stage
    writes a manifest there, `NAME.json`, and its scratch tables are removed. Rerunning with the
    same `work_dir` resumes after the last manifest, so use a new one if inputs or stages change.
    """
    work_folder = Folder(spark, work_dir or scratch_folder(spark, "pipeline"))
    docs = plans.read_repartitioned(spark, sf_dir, "documents")
    source = Folder(spark, sf_dir).uri
    for name, transform in STAGES:
        if not work_folder.has(f"{name}.json"):
            # Use a unique directory per attempt so partial output from a failure is never read.
            output_uri = f"{work_folder.uri}/{name}-{uuid.uuid4().hex}"
            with staging(spark, keep=False):
                transform(spark, docs, sf_dir).write.parquet(output_uri)
            new_manifest = {
                "source": source,
                "result": output_uri,
                "rows": spark.read.parquet(output_uri).count(),
            }
            work_folder.publish_text(f"{name}.json", json.dumps(new_manifest))
        manifest = json.loads(work_folder.read_text(f"{name}.json"))
        if manifest["source"] != source:
            raise ValueError(
                f"In {work_folder.path}, {name} has read {manifest['source']}, not {source}."
            )
        logger.info("%s gave %d rows", name, manifest["rows"])
        docs = spark.read.parquet(manifest["result"])
        source = manifest["result"]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    parser.add_argument(
        "--work-dir", help="folder for each stage's result; reuse it to resume"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    run(build_session(), args.data_dir, args.work_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
