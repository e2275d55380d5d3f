"""Tests that streaming jobs resume after a stop or failure without data loss or duplicates."""

import pytest
from pyspark.errors import StreamingQueryException
from auditlake.schemas import AUDIT_EVENTS, BUS_MESSAGES
from auditlake.sources.feeds import Feed
from auditlake.streaming import deadlines, tracker
from tests.support import at, collect_column, make_event, frame, records


class FeedFixture:
    """A single-table streaming source that tests can append rows to."""

    def __init__(self, spark, path, table):
        self.table = table
        self.feed = Feed(spark, str(path), table.schema)

    def after(self, *rows):
        """Append `rows` to the feed and return its streaming DataFrame."""
        if rows:
            self.feed.add(frame(self.feed.spark, self.table, rows))
        return self.feed.stream()


@pytest.fixture
def topic(spark, tmp_path):
    return FeedFixture(spark, tmp_path / "topic", BUS_MESSAGES)


@pytest.fixture
def log(spark, tmp_path):
    return FeedFixture(spark, tmp_path / "log", AUDIT_EVENTS)


def copy(txn, batch_df):
    txn.append("copies", batch_df)


def inject_failure(*_):
    raise OSError("made-up failure")


def await_injected_failure(query):
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        query.awaitTermination()


def test_late_start_event_changes_matched_completion(log, store):
    def run_tracker(*rows):
        tracker.start_workflow_tracker(log.after(*rows), store).awaitTermination()
        [state] = records(tracker.workflow_states(store.snapshot()))
        return state["status"], state["completed_at"], state["event_count"]

    def make_workflow_event(number, type_suffix, payload=None):
        return make_event(
            number, f"Workflow{type_suffix}", payload, correlation_id="wf"
        )

    assert run_tracker(make_workflow_event(2, "Complete", {"error": ""})) == (
        "unstarted",
        None,
        1,
    )
    assert run_tracker(
        make_workflow_event(3, "Started"), make_workflow_event(4, "Complete")
    ) == ("completed", at(4), 3)
    assert run_tracker(make_workflow_event(1, "Started")) == ("failed", at(2), 4)


def test_overdue_flag_is_corrected_when_completion_arrives(log, store):
    def run_deadline_check(*rows):
        deadlines.start_audit_deadlines(log.after(*rows), store).awaitTermination()
        return collect_column(store.read(deadlines.AUDITS), "is_overdue", "started_at")

    start_events = [
        make_event(minute, "AuditStarted", correlation_id="wf") for minute in (58, 59)
    ]
    assert run_deadline_check(*start_events) == [True, True]
    assert run_deadline_check(
        make_event(119, "AuditCompleted", correlation_id="wf")
    ) == [True, False]
