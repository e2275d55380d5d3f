"""Tests that the store commits a job's writes atomically and never deletes files."""

from pathlib import Path

import pytest

from auditlake.sources import store as store_module
from auditlake.sources.store import Store


def make_key_value_df(spark, **values):
    rows = ", ".join(f"('{key}', {value})" for key, value in values.items())
    return spark.sql(f"VALUES {rows} AS pairs(key, value)")


def read_sorted_rows(source, table="pairs"):
    return sorted(map(tuple, source.read(table).collect()))


def test_transaction_commits_writes_atomically(spark, store):
    with store.transaction() as txn:
        txn.append("pairs", make_key_value_df(spark, a=1))
        txn.append("others", make_key_value_df(spark, b=2))
        assert read_sorted_rows(txn) == [("a", 1)]
        assert store.snapshot().folders() == {}
    assert (read_sorted_rows(store), read_sorted_rows(store, "others")) == (
        [("a", 1)],
        [("b", 2)],
    )


def test_failed_transaction_preserves_last_committed_state(spark, store):
    with store.transaction() as txn:
        txn.append("pairs", make_key_value_df(spark, a=1))
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.replace("pairs", make_key_value_df(spark, b=2))
        txn.marks["progress"] = 1 / 0
    assert read_sorted_rows(store) == [("a", 1)]
    assert store.snapshot().version == 1


def test_second_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.transaction() as slow_txn:
        slow_txn.marks["writer"] = "slow"
        with store.transaction() as fast_txn:
            fast_txn.marks["writer"] = "fast"
    assert store.snapshot().marks == {"writer": "fast"}


def test_snapshot_resolves_latest_version_after_each_commit(store):
    for version in range(1, 20):
        with store.transaction() as txn:
            txn.marks["number"] = version
        assert store.snapshot().marks["number"] == store.snapshot().version == version


def test_patches_apply_in_order_and_compact_past_threshold(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    with store.transaction() as txn:
        txn.append("pairs", make_key_value_df(spark, a=1, b=1, c=1))
        txn.upsert("pairs", make_key_value_df(spark, a=2, d=2), ["key"])
        txn.delete("pairs", make_key_value_df(spark, b=1, d=2), ["key"])
    files_before = set(Path(store.root).rglob("*.parquet"))
    with store.transaction() as txn:
        txn.upsert("pairs", make_key_value_df(spark, b=3), ["key"])

    assert read_sorted_rows(store) == [("a", 2), ("b", 3), ("c", 1)]
    assert len(store.snapshot().folders()["pairs"]) == 1
    assert read_sorted_rows(store.snapshot(1)) == [("a", 2), ("c", 1)]
    assert files_before < set(Path(store.root).rglob("*.parquet"))


def test_table_supports_external_location(spark, tmp_path):
    store = Store(spark, str(tmp_path / "root"), {"pairs": str(tmp_path / "elsewhere")})
    with store.transaction() as txn:
        txn.append("pairs", make_key_value_df(spark, a=1))
    assert list((tmp_path / "elsewhere").rglob("*.parquet"))
    assert read_sorted_rows(Store(spark, store.root)) == [("a", 1)]


def test_reading_unknown_table_raises_unless_schema_is_given(store):
    assert store.snapshot().read("pairs", "key string").collect() == []
    with pytest.raises(KeyError, match="no table pairs"):
        store.read("pairs")
