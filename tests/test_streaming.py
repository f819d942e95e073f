"""Check that streaming jobs match batch results with out-of-order input and injected failures.

All messages, including the malformed ones, are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stockplan.plans.inputs_sql import STOCK_LINES
from stockplan.plans.stock_sql import STOCK_MEASURES
from stockplan.sinks.table import Table
from stockplan.streaming import (
    entity_states,
    entity_states_sql,
    pairing,
    pairing_sql,
    queues,
    queues_sql,
    stock,
    stock_sql,
)
from tests.support import add_file, add_rows, assert_same_rows, sorted_rows, run_sql

# (streaming job, source table, SQL for the expected result, table writes per micro-batch)
STREAMING_CASES = [
    (queues.consume_events, "queue_messages", queues_sql.CONSUME_EVENTS, 1),
    (queues.route_events, "queue_messages", queues_sql.ROUTE_EVENTS, 1),
    (queues.latest_event, "queue_messages", queues_sql.LATEST_EVENT, 1),
    (queues.stream_queue_traffic, "queue_messages", queues_sql.STREAM_QUEUE_TRAFFIC, 2),
    (pairing.match_replies, "queue_messages", pairing_sql.MATCH_REPLIES, 2),
    (
        pairing.carry_query_parameters,
        "queue_messages",
        pairing_sql.CARRY_QUERY_PARAMETERS,
        3,
    ),
    (
        stock.stream_shortage_alerts,
        "queue_messages",
        stock_sql.STREAM_SHORTAGE_ALERTS,
        2,
    ),
    (stock.stream_daily_units, "order_items", stock_sql.STREAM_DAILY_UNITS, 2),
    (
        entity_states.stream_entity_states,
        "events",
        entity_states_sql.STREAM_ENTITY_STATES,
        3,
    ),
    (queues.stock_queue_replica, "stock_rows", queues_sql.STOCK_QUEUE_REPLICA, 2),
]

MIDNIGHT = datetime(2021, 5, 20)


def split_into_batches(data_dir: str, table_name: str, num_batches: int = 2):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return [
        table.take(list(range(start, len(table), num_batches)))
        for start in range(num_batches)
    ]


def crash_after_write(monkeypatch, write_count: int) -> None:
    """Fail the job right after ``write_count`` table writes, before the micro-batch is committed."""
    original_commit, commits = Table._commit, []

    def failing_commit(*args, **kwargs):
        commits.append(original_commit(*args, **kwargs))
        if len(commits) == write_count:
            raise RuntimeError("stopped")

    monkeypatch.setattr(Table, "_commit", failing_commit)


def make_message(
    seq: int, offset_seconds: float, queue_name: str = "main", **columns
) -> dict:
    return {
        "seq": seq,
        "sent_at": MIDNIGHT + timedelta(seconds=offset_seconds),
        "queue_name": queue_name,
        **columns,
    }


@pytest.mark.parametrize(
    ("job", "source", "sql", "writes"),
    STREAMING_CASES,
    ids=[job.__name__ for job, *_ in STREAMING_CASES],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, rough_dir, tmp_path, job, source, sql, writes
):
    data_dir = f"{tmp_path}/in"
    out_dir = f"{tmp_path}/out"
    for table_name in ("subscription_log", "site_forecasts"):
        add_file(
            data_dir, table_name, pq.read_table(f"{rough_dir}/{table_name}.parquet")
        )
    for batch, writes_before_crash in zip(
        split_into_batches(rough_dir, source), (writes, 1)
    ):
        add_file(data_dir, source, batch)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            crash_after_write(patch, writes_before_crash)
            job(spark, data_dir, out_dir=out_dir)
        result = job(spark, data_dir, out_dir=out_dir)
    assert_same_rows(result, run_sql(rough_dir, sql))


def count_stored_rows(directory) -> int:
    return sum(
        pq.read_metadata(path).num_rows for path in directory.rglob("part-*.parquet")
    )


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    [pytest.param(*case[:3], id=case[0].__name__) for case in STREAMING_CASES[3:]],
)
def test_incremental_batch_writes_only_changed_rows(
    spark, sample_dir, tmp_path, job, source, sql
):
    add_file(
        tmp_path / "in",
        "site_forecasts",
        pq.read_table(f"{sample_dir}/site_forecasts.parquet"),
    )
    table = pq.read_table(f"{sample_dir}/{source}.parquet")
    is_late = np.arange(len(table)) % (len(table) // 5) == len(table) // 6
    row_counts = []
    for batch in (table.filter(~is_late), table.filter(is_late)):
        add_file(tmp_path / "in", source, batch)
        result = job(spark, f"{tmp_path}/in", out_dir=f"{tmp_path}/out")
        row_counts.append(count_stored_rows(tmp_path / "out"))
    assert_same_rows(result, run_sql(sample_dir, sql))
    # A late event also updates the user's opening state for each later day, up to a month's worth.
    rows_per_change = 35 if source == "events" else 3
    assert (
        row_counts[1] - row_counts[0]
        <= rows_per_change * is_late.sum()
        < row_counts[0] / 10
    )


def test_consumers_read_each_published_line_exactly_once(spark, small_dir, tmp_path):
    queue_dir = f"{tmp_path}/out/published"
    out_dir = f"{tmp_path}/out"
    stock_lines = run_sql(
        small_dir,
        f"SELECT row_ord, 'storage-' || team_id AS publisher FROM ({STOCK_LINES})",
    )
    subscription = {
        "change_id": 1,
        "changed_at": datetime(2020, 1, 1),
        "subscriber": "desk",
        "change_kind": "register",
    }
    publishers = set(stock_lines["publisher"].to_pylist())
    add_rows(
        queue_dir,
        "subscription_log",
        [subscription | {"publisher": name} for name in publishers],
    )
    for batch in split_into_batches(small_dir, "stock_rows"):
        add_file(tmp_path, "stock_rows", batch)
        queues.publish_events(spark, str(tmp_path), out_dir=out_dir)
        # Simulate an orphan file from a failed attempt, which is not in the publisher's commit log.
        add_rows(
            queue_dir,
            "queue_messages",
            [make_message(-1, 0, topic="data_update", body="{}")],
        )
        consumed_df = queues.consume_events(spark, queue_dir, out_dir=out_dir)
    assert sorted_rows(
        consumed_df.filter("outcome = 'handled'"), "seq", "publisher"
    ) == sorted_rows(stock_lines)
    assert sorted_rows(
        queues.route_events(spark, queue_dir), "seq", "publisher"
    ) == sorted_rows(stock_lines)
    assert {
        row.publisher for row in queues.latest_event(spark, queue_dir).collect()
    } == publishers


def test_published_bodies_deserialize_to_stock_lines(spark, rough_dir, tmp_path):
    for batch in split_into_batches(rough_dir, "stock_rows"):
        add_file(tmp_path, "stock_rows", batch)
        published_df = queues.publish_events(
            spark, str(tmp_path), out_dir=f"{tmp_path}/out"
        )
    fields = ["row_ord", "snapshot_date", "ssku", "sto_name", "storage_to_send"]
    assert_same_rows(
        published_df.select(fields), run_sql(rough_dir, STOCK_MEASURES).select(fields)
    )
    for row in published_df.collect():
        assert (row.queue_name, row.topic) == ("main", "data_update")
        assert json.loads(row.body) == {name: row[name] for name in fields} | {
            "snapshot_date": str(row.snapshot_date)
        }


def test_routes_messages_by_topic_and_quarantines_malformed_bodies(spark, tmp_path):
    messages = [
        make_message(seq, 0, topic="instantiate", body=body)
        for seq, body in enumerate(['"up"', "{x"])
    ]
    messages.append(make_message(2, 0, body="1"))
    add_rows(tmp_path, "queue_messages", messages)
    queues.consume_events(spark, str(tmp_path), out_dir=str(tmp_path))
    stored_df = Table(spark, f"{tmp_path}/consumed/messages").read()
    assert sorted_rows(stored_df, "tray", "body") == [
        ("ignored", "1"),
        ("instantiate", '"up"'),
        ("quarantine", "{x"),
    ]


def test_late_arriving_reply_after_midnight_corrects_timeout(spark, tmp_path):
    def run_batch(*messages):
        add_rows(tmp_path, "queue_messages", messages)
        calls_df = pairing.match_replies(spark, str(tmp_path), out_dir=str(tmp_path))
        return sorted_rows(
            calls_df, "request_seq", "reply_seq", "wait_seconds", "timed_out"
        )

    requests = [
        make_message(seq, -10, "rpc_queue", correlation_id=str(seq), reply_to="back")
        for seq in (1, 2, 3)
    ]
    assert run_batch(*requests[:2]) == [(1, None, None, True), (2, None, None, True)]
    replies = [
        make_message(4, 50, "back", correlation_id="1"),
        make_message(5, 50.000001, "back", correlation_id="2"),
        make_message(6, -11, "back", correlation_id="2"),
        make_message(7, 0, "other", correlation_id="2"),
        make_message(8, 1, "back", correlation_id="3"),
    ]
    assert run_batch(*replies) == [(1, 4, 60, False), (2, None, None, True)]
    assert run_batch(requests[2])[-1] == (3, 8, 11, False)


def test_late_arriving_query_parameters_propagate_to_later_days(spark, tmp_path):
    def run_batch(seq, offset_days, topic, body=None):
        add_rows(
            tmp_path,
            "queue_messages",
            [
                make_message(
                    seq, offset_days * 86400, publisher="p", topic=topic, body=body
                )
            ],
        )
        return sorted_rows(
            pairing.carry_query_parameters(
                spark, str(tmp_path), out_dir=str(tmp_path)
            ).drop("publisher")
        )

    assert run_batch(1, 5, "data_update") == [(1, None, "us", None)]
    assert run_batch(2, 0, "sql_update", '{"country": "de", "limit": 5}') == [
        (1, 2, "de", 5)
    ]
    assert run_batch(3, 3, "sql_update", '{"limit": "9"}') == [(1, 3, "us", None)]
    assert run_batch(4, 1, "data_update") == [(1, 3, "us", None), (4, 2, "de", 5)]
    count_before = count_stored_rows(tmp_path / "parameters/updates")
    assert run_batch(5, 0.5, "sql_update", '{"country": "jp"}') == [
        (1, 3, "us", None),
        (4, 5, "jp", None),
    ]
    assert count_stored_rows(tmp_path / "parameters/updates") == count_before + 1


def test_sufficient_stock_clears_alert_until_forecast_increases(spark, tmp_path):
    def run_batch(seq, units):
        body = json.dumps({"sku": "A", "site": "us", "storage_to_send": units})
        add_rows(
            tmp_path,
            "queue_messages",
            [make_message(seq, seq, topic="data_update", body=body)],
        )
        return sorted_rows(
            stock.stream_shortage_alerts(spark, str(tmp_path), out_dir=str(tmp_path))
        )

    add_rows(
        tmp_path,
        "site_forecasts",
        [{"sku": "A", "site_label": "美国站", "qty_202105": 4.0, "qty_202106": 4.0}],
    )
    assert run_batch(1, 5) == [("A", "us", 1, 5, date(2021, 6, 1), -3)]
    assert run_batch(3, 8) == []
    assert run_batch(2, 0) == []

    add_rows(
        tmp_path,
        "site_forecasts",
        [{"sku": "A", "site_label": "美国站", "qty_202105": 6.0}],
    )
    alerts_df = stock.stream_shortage_alerts(
        spark, str(tmp_path), out_dir=str(tmp_path)
    )
    assert sorted_rows(alerts_df) == [("A", "us", 3, 8, date(2021, 5, 1), -2)]
