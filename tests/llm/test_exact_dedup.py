"""Check that multi-stage exact deduplication finds the same groups as full-text comparison."""

import hashlib
import re

import pytest

from auditlake.llm import exact_dedup, plans, statements
from auditlake.operators import joins
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, sort_rows, collect_tuples
from tests.support import assert_same_rows, physical_plan, records, run_sql

NEAR_DUPLICATE_ROWS = [
    (20, "p" * 300 + "end"),
    (21, "p" * 300 + "END"),
    (22, "p" * 300 + "end"),
    (23, " x"),
]


def reference_duplicate_flags(rows):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "") for row in rows]
    for index, (row, text) in enumerate(zip(rows, texts)):
        group = [n for n, other in enumerate(texts) if other == text]
        canonical_index = min(group, key=lambda n: (rows[n][0] is None, rows[n][0]))
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield row[0], rows[canonical_index][0], len(
            group
        ), index == canonical_index, digest


def test_duplicate_flags_match_reference_for_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATE_ROWS
    assert collect_tuples(
        exact_dedup.mark_copies(make_corpus(spark, rows))
    ) == sort_rows(reference_duplicate_flags(rows))


def test_keeps_one_unmodified_row_per_duplicate_group(spark, as_if_large):
    rows = (
        EDGE_CASE_ROWS
        + NEAR_DUPLICATE_ROWS
        + [(n, "a third of all rows") for n in range(100, 110)]
    )
    docs = make_corpus(spark, rows)
    deduplicated_df = exact_dedup.drop_copies(docs)
    assert deduplicated_df.columns == docs.columns
    expected = (
        row[:2] for row, flags in zip(rows, reference_duplicate_flags(rows)) if flags[3]
    )
    assert collect_tuples(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_only_texts_with_matching_length_and_prefix_are_fully_hashed(spark):
    docs = make_corpus(spark, [*NEAR_DUPLICATE_ROWS, (24, "q" * 303), (25, "p" * 400)])
    assert collect_tuples(
        exact_dedup.hash_duplicate_candidates(docs), "identity.doc_id"
    ) == [(20,), (21,), (22,)]


def test_non_candidates_have_null_digest_when_digest_all_is_false(spark):
    rows = [*NEAR_DUPLICATE_ROWS, (24, "q" * 303), (25, "p" * 400)]
    expected = (
        (*flags[:4], flags[4] if flags[0] <= 22 else None)
        for flags in reference_duplicate_flags(rows)
    )
    flagged_df = exact_dedup.mark_copies(make_corpus(spark, rows), digest_all=False)
    assert collect_tuples(flagged_df) == sort_rows(expected)


def test_saturated_prefilter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(joins, "SCREEN_WORDS", 1)
    rows = [(n, f"text {n % 150}") for n in range(250)]
    assert collect_tuples(
        exact_dedup.mark_copies(make_corpus(spark, rows))
    ) == sort_rows(reference_duplicate_flags(rows))


@pytest.mark.parametrize("operator", [exact_dedup.mark_copies, exact_dedup.drop_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_corpus(spark, [])).count() == 0


def test_plan_matches_reference_sql_without_python_udfs_or_text_shuffle(
    spark, sample_dir
):
    result = plans.exact_copies(spark, sample_dir)
    assert not re.search(
        r"Python|Arrow|\) Exchange\nInput .*text#", physical_plan(result)
    )
    assert_same_rows(
        records(result),
        run_sql(sample_dir, statements.EXACT_DUPLICATES_SQL).to_pylist(),
    )
