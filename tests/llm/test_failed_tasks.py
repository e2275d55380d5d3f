"""Results are unchanged when every task that reads the input fails midway and is retried."""

import os

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from auditlake.llm import context_tree, exact_dedup, packing, plans, simhash, warc
from auditlake.session import stage
from tests.llm.support import make_corpus, sort_rows, generate_text, collect_tuples
from tests.support import T0

ROWS = [(n, generate_text(n % 70), "abc"[n % 3]) for n in range(90)]


def code_lengths(docs):
    scored = context_tree.compute_code_lengths(docs, F.col("doc_id") % 7 != 2, depth=2)
    return scored.select("doc_id", "coded_bytes", F.round("log10_p", 6))


def packed(docs):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], plans.TOKENIZER_FILE)
    return packing.pack_documents(docs, tokenizer_path, plans.END_TOKEN)


def inject_task_failures(df, marker_dir):
    """Wrap `df` so each task's first attempt fails and writes a marker file to `marker_dir`."""
    marker_dir.mkdir()

    def fail_first_attempt(batches):
        context = TaskContext.get()
        for batch in batches:
            if context.attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                (marker_dir / str(context.taskAttemptId())).touch()
                raise OSError("a made-up failure")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.fixture(scope="module")
def docs(spark):
    return stage(make_corpus(spark, ROWS).select("doc_id", "text", "source"))


@pytest.mark.parametrize(
    "operator",
    [
        code_lengths,
        exact_dedup.mark_copies,
        simhash.drop_near_copies,
        lambda docs: plans.build_training_mix(docs).allotments(),
        packed,
    ],
    ids=["context_tree", "exact_dedup", "simhash", "curriculum", "packing"],
)
def test_task_retries_do_not_drop_or_duplicate_rows(docs, operator, tmp_path):
    actual = collect_tuples(operator(inject_task_failures(docs, tmp_path / "deaths")))
    assert any((tmp_path / "deaths").iterdir())
    assert actual == collect_tuples(operator(docs))


def test_archive_contains_each_page_once_after_task_retries(docs, tmp_path):
    pages = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    pages = inject_task_failures(pages, tmp_path / "deaths")
    archive = warc.write_archive(pages, str(tmp_path / "archive"), T0)
    assert any((tmp_path / "deaths").iterdir())
    assert collect_tuples(archive.pages(), "page_id", "html", "url") == sort_rows(ROWS)
