"""Test helpers for building small tables and comparing results."""

import io
import json
import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from auditlake.schemas import NOW, STORED_TABLES
from auditlake.session import overridden

T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)
TICK = timedelta(microseconds=1)


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def uuid(number):
    return f"0195abcd-0000-7000-8000-{number:012x}"


def make_event(number, event_type="ScanRequested", payload=None, **overrides):
    """Build an audit event row with a timestamp `number` minutes after `T0`."""
    event_data = payload if isinstance(payload, str) else json.dumps(payload or {})
    return {
        "id": number,
        "event_id": uuid(number),
        "event_version": 1,
        "event_type": event_type,
        "platform": "scan",
        "timestamp": at(number),
        "event_data": event_data,
        "created_at": at(number),
    } | overrides


def make_message(offset, value=None, **overrides):
    """Build a bus message containing `value`, or by default a valid event with `overrides`."""
    envelope = {
        "event_id": uuid(offset),
        "event_version": 1,
        "event_type": "ScanRequested",
        "platform": "scan",
    }
    return {
        "topic_offset": offset,
        "topic_partition": 0,
        "received_at": at(offset),
        "message_value": json.dumps(envelope | overrides) if value is None else value,
    }


def make_change_request(number, table, kind, data, **overrides):
    return {
        "change_id": number,
        "statement_id": number,
        "requested_at": at(number),
        "target_table": table.name,
        "change_kind": kind,
        "rule_id": None,
        "row_data": data if data is None or isinstance(data, str) else json.dumps(data),
    } | overrides


def make_workspace(number, **overrides):
    return {
        "id": number,
        "workspace_id": f"ws{number}",
        "user_id": "owner",
        "name": f"Workspace {number}",
        "jurisdiction": "EU",
    } | overrides


def to_arrow_table(table, rows):
    """Convert `rows` to an Arrow table with `table`'s schema, using defaults for omitted columns."""
    defaults = {f.name: T0 if f.default is NOW else f.default for f in table.fields}
    return pa.Table.from_pylist(
        [defaults | row for row in rows], to_arrow_schema(table.schema)
    )


def frame(spark, table, rows):
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def make_text_df(spark, values):
    """Build a DataFrame with `values` in column `text` and the row index in column `n`."""
    text = pa.array(list(values), pa.string())
    return spark.createDataFrame(
        pa.table({"n": range(len(text)), "text": text})
    ).coalesce(1)


def store_tables(store, **rows):
    """Append rows, keyed by table name, to the store in one transaction."""
    with store.transaction() as txn:
        for table in STORED_TABLES:
            if table.name in rows:
                txn.append(table.name, frame(store.spark, table, rows[table.name]))
    return store


def write_table(directory, table, rows):
    pq.write_table(
        to_arrow_table(table, rows), Path(directory) / f"{table.name}.parquet"
    )


def read_table(directory, table):
    return pq.read_table(Path(directory) / f"{table.name}.parquet").to_pylist()


def records(df):
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_column(df, column, order_by):
    return [row[column] for row in records(df.orderBy(order_by))]


def collect_sorted_rows(df, *columns):
    """Collect `columns` (default: all) as sorted tuples, decoding `event_id` to its number."""
    return sorted(
        tuple(
            int(value[-12:], 16) if name == "event_id" else value
            for name, value in row.items()
        )
        for row in records(df.select(*columns or ["*"]))
    )


def largest_task_share(df, of_rows=None):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert of_rows in (None, sum(sizes))
    return max(sizes) / sum(sizes)


def physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def broadcast_columns(df):
    """Return the set of input column names for each broadcast exchange in the plan."""
    inputs = re.findall(r"\) BroadcastExchange\nInput (.*)", physical_plan(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def executed_plan(df):
    """Execute `df` and return its physical plan with metrics populated."""
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    return plan


def count_scanned_rows(df):
    """Execute `df` and return the total number of rows output by its scans."""
    scans = executed_plan(df).collectLeaves()
    return sum(
        scans.apply(n).longMetric("numOutputRows").value() for n in range(scans.size())
    )


def count_shuffled_rows(df, column):
    """Execute `df` and count the rows written by shuffles whose schema includes `column`."""
    nodes, total = [executed_plan(df)], 0
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            total += node.longMetric("shuffleRecordsWritten").value()
    return total


def run_sql(directory, query):
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected, json_columns=()):
    """Assert two lists of dicts match in any order, comparing `json_columns` as parsed JSON."""

    def normalize(name, value):
        if name in json_columns and value is not None:
            return json.dumps(json.loads(value), sort_keys=True)
        if isinstance(value, datetime):
            return value.astimezone(timezone.utc).isoformat()
        if isinstance(value, float):
            return float(f"{value:.11g}")
        return tuple(value) if isinstance(value, list) else value

    def to_multiset(rows):
        return Counter(
            tuple((n, normalize(n, row[n])) for n in sorted(row)) for row in rows
        )

    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows, such as {sorted(extra, key=repr)[:2]};\n"
        f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )
