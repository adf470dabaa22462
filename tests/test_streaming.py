"""Test streaming monitors with out-of-order rows, mid-batch failures and late-arriving data."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from oddsmith.plans import monitors, monitors_sql
from oddsmith.sources import partitioned
from oddsmith.streaming.feeds import HeartbeatMonitor
from oddsmith.streaming.quotes import QuoteBoard, ValueAlerts
from oddsmith.streaming.risk import DrawdownMonitor
from tests.support import assert_same_rows, collect_column, make_input_table

NOON = datetime(2025, 9, 1, 12)
STREAM_INPUT_TABLES = {
    "stream_calibration_gate": "forecasts",
    "stream_rolling_calibration": "forecasts",
    "stream_quote_board": "odds_quotes",
    "stream_value_alerts": "odds_quotes",
    "stream_heartbeat_monitor": "heartbeats",
    "stream_silence_stops": "heartbeats",
    "stream_drawdown_stops": "bet_positions",
    "stream_source_quality": "raw_files",
}


@contextmanager
def unreadable(folder: Path) -> Iterator[None]:
    """Temporarily corrupt the Parquet files under `folder` so that any read of them fails."""
    contents = {file: file.read_bytes() for file in folder.rglob("*.parquet")}
    assert contents
    for file in contents:
        file.write_bytes(b"spoilt")
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def is_stateless(workspace, name: str) -> bool:
    checkpoint_dir = Path(workspace.progress(name))
    return (checkpoint_dir / "offsets").exists() and not (
        checkpoint_dir / "state"
    ).exists()


@pytest.mark.parametrize("name", STREAM_INPUT_TABLES)
def test_output_matches_sql_after_shuffled_input_and_crash_recovery(
    spark, data, database, tmp_path, monkeypatch, name
):
    for table in {STREAM_INPUT_TABLES[name], "forecasts"}:
        rows = pq.read_table(Path(data, f"{table}.parquet"))
        folder = tmp_path / f"{table}.parquet"
        folder.mkdir()
        shuffled_indices = np.random.default_rng(0).permutation(len(rows))
        for part, indices in enumerate(np.array_split(shuffled_indices, 2)):
            pq.write_table(rows.take(indices), folder / f"{part}.parquet")
    query = getattr(monitors, name)

    def crash_on_second_batch(write_fn):
        def write_and_crash(*args):
            write_fn(*args)
            if any(tmp_path.glob("work/progress/*/commits/0")):
                raise OSError("stopped")

        return write_and_crash

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        writer_name = (
            "append_periods" if name == "stream_value_alerts" else "write_periods"
        )
        patch.setattr(
            partitioned,
            writer_name,
            crash_on_second_batch(getattr(partitioned, writer_name)),
        )
        query(spark, str(tmp_path), str(tmp_path / "work"))
    expected = database.sql(getattr(monitors_sql, name.upper())).to_arrow_table()
    assert_same_rows(query(spark, str(tmp_path), str(tmp_path / "work")), expected)


def test_late_win_retracts_drawdown_stop(workspace, deliver):
    def make_settlement(position_id: int, profit: int | None) -> dict:
        account = {"account_id": 1, "bankroll_cents": 10_000, "closed_at": NOON}
        return {**account, "position_id": position_id, "profit_cents": profit}

    monitor = DrawdownMonitor(workspace)
    assert deliver(monitor, "bet_positions", [make_settlement(0, None)]).isEmpty()
    stops_df = deliver(
        monitor, "bet_positions", [make_settlement(1, -100), make_settlement(3, -100)]
    )
    assert collect_column(stops_df, "position_id") == [3]
    assert deliver(monitor, "bet_positions", [make_settlement(2, 1)]).isEmpty()


def test_settlement_batch_reads_only_affected_day_partitions(workspace, deliver):
    def make_loss(position_id: int, day: int) -> dict:
        account = {"account_id": 1, "bankroll_cents": 10_000, "profit_cents": -100}
        return {
            **account,
            "position_id": position_id,
            "closed_at": NOON + timedelta(days=day),
        }

    monitor = DrawdownMonitor(workspace)
    deliver(monitor, "bet_positions", [make_loss(0, 0), make_loss(1, 1)])
    with unreadable(Path(workspace.table("settlements"), "risk_day=2025-09-02")):
        stops_df = deliver(monitor, "bet_positions", [make_loss(0, 0), make_loss(2, 0)])
    assert collect_column(stops_df, "position_id") == [2]


def test_value_alerts_are_deduplicated_without_state_store(spark, workspace, deliver):
    def make_quote(quote_id: int, days_ago: int, odds: float) -> dict:
        timestamps = dict.fromkeys(
            ("quoted_at", "received_at"), NOON - timedelta(days=days_ago)
        )
        return {
            **timestamps,
            "quote_id": quote_id,
            "match_id": 1,
            "selection": "H",
            "odds": odds,
        }

    forecast = {"match_id": 1, "kickoff_utc": NOON, "proba_h": 0.5}
    monitor = ValueAlerts(workspace, make_input_table(spark, "forecasts", [forecast]))
    deliver(
        monitor,
        "odds_quotes",
        [make_quote(1, 90, 2.5), make_quote(1, 90, 2.5), make_quote(2, 90, 2.0)],
    )
    with unreadable(Path(workspace.table("value_alerts"))):
        deliver(monitor, "odds_quotes", [make_quote(3, 0, 3.0)])
    alerts_df = deliver(
        monitor, "odds_quotes", [make_quote(1, 90, 2.5), make_quote(4, 90, 2.1)]
    )
    assert collect_column(alerts_df, "quote_id", "quote_id") == [1, 3, 4]
    assert is_stateless(workspace, "value_alerts")


def test_late_heartbeat_merges_sessions_across_midnight(workspace, deliver):
    start = datetime(2025, 9, 1, 23, 59)

    def make_heartbeats(*seconds: int) -> list[dict]:
        return [
            {"feed_id": 1, "beat_at": start + timedelta(seconds=s)} for s in seconds
        ]

    monitor = HeartbeatMonitor(workspace, start + timedelta(seconds=180))
    sessions_df = deliver(monitor, "heartbeats", make_heartbeats(0, 120))
    assert collect_column(sessions_df, "timed_out", "first_beat") == [True, False]
    merged_df = deliver(monitor, "heartbeats", make_heartbeats(60, 120, 181))
    assert merged_df.select("n_beats", "timed_out").collect() == [(3, False)]
    assert is_stateless(workspace, "heartbeat_stretches")


def test_bounded_memory_board_quarantines_invalid_quotes_and_counts_late_ones(
    workspace, deliver
):
    def make_quote(
        quote_id: int, hours_ago: int, odds: float, selection: str = "H"
    ) -> dict:
        line = {
            "match_id": 1,
            "bookmaker": "b",
            "selection": selection,
            "received_at": NOON,
        }
        quoted_at = NOON - timedelta(hours=hours_ago)
        return {**line, "quote_id": quote_id, "quoted_at": quoted_at, "odds": odds}

    monitor = QuoteBoard(workspace, every=timedelta(seconds=0.1))
    first_batch = [
        make_quote(1, 1, 2.0),
        make_quote(2, 7, 2.0),
        make_quote(3, 0, 1.0),
        make_quote(4, 0, 2.0, "X"),
    ]
    deliver(monitor, "odds_quotes", first_batch)
    board_df = deliver(monitor, "odds_quotes", [*first_batch, make_quote(5, 6, 3.0)])
    assert board_df.select("n_quotes", "open_odds", "last_odds").collect() == [
        (2, 3.0, 2.0)
    ]
    reasons = collect_column(monitor.quarantined(), "reason", "quote_id")
    assert reasons == ["stale", "invalid odds", "unknown selection"]

    late_quote = make_quote(6, 2_000, 4.0)
    board_df = deliver(
        monitor, "odds_quotes", [late_quote | {"received_at": late_quote["quoted_at"]}]
    )
    assert board_df.select("n_quotes", "open_odds").collect() == [(3, 4.0)]


def test_board_deduplicates_across_years_without_reading_other_lines(
    workspace, deliver
):
    def make_quote(quote_id: int, match_id: int, years: int) -> dict:
        timestamps = dict.fromkeys(
            ("quoted_at", "received_at"), NOON.replace(year=NOON.year + years)
        )
        line = {"match_id": match_id, "bookmaker": "b", "selection": "H"}
        return {**timestamps, **line, "quote_id": quote_id, "odds": 1.0 + quote_id}

    monitor = QuoteBoard(workspace, buckets=1)
    deliver(
        monitor,
        "odds_quotes",
        [make_quote(1, 7, 0), make_quote(2, 7, 0), make_quote(3, 7, 1)],
    )
    with unreadable(Path(workspace.table("accepted_quotes"))):
        deliver(monitor, "odds_quotes", [make_quote(9, 8, 5)])
    board_df = deliver(
        monitor, "odds_quotes", [make_quote(4, 7, 6), make_quote(1, 7, 0)]
    )
    actual = board_df.select("match_id", "n_quotes", "open_odds", "last_odds").collect()
    assert sorted(actual) == [(7, 4, 2.0, 5.0), (8, 1, 10.0, 10.0)]
    assert is_stateless(workspace, "quote_board")


def make_daily_quote(day: int) -> dict:
    timestamps = dict.fromkeys(("quoted_at", "received_at"), NOON + timedelta(days=day))
    line = {"match_id": 1, "bookmaker": "b", "selection": "H"}
    return {**timestamps, **line, "quote_id": day, "odds": 2.0 + day}


def test_board_updates_line_incrementally_without_reading_quote_history(
    workspace, deliver
):
    monitor = QuoteBoard(workspace, buckets=1)
    deliver(monitor, "odds_quotes", [make_daily_quote(1), make_daily_quote(3)])
    with unreadable(Path(workspace.table("accepted_quotes"))):
        deliver(monitor, "odds_quotes", [make_daily_quote(0), make_daily_quote(2)])
    board_df = deliver(monitor, "odds_quotes", [make_daily_quote(2)])
    assert board_df.select("n_quotes", "open_odds", "last_odds").collect() == [
        (4, 2.0, 5.0)
    ]


def test_board_recovers_quotes_written_before_crash(workspace, deliver, monkeypatch):
    def fail_merge(*args):
        raise OSError("stopped")

    monitor = QuoteBoard(workspace, buckets=1)
    deliver(monitor, "odds_quotes", [make_daily_quote(1)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(partitioned.PartitionedTable, "merge", fail_merge)
        deliver(monitor, "odds_quotes", [make_daily_quote(0)])
    board_df = deliver(monitor, "odds_quotes", [make_daily_quote(2)])
    assert board_df.select("n_quotes", "open_odds", "last_odds").collect() == [
        (3, 2.0, 4.0)
    ]


def test_board_without_opening_timestamps_accepts_earlier_quote(workspace, deliver):
    monitor = QuoteBoard(workspace, buckets=1)
    deliver(monitor, "odds_quotes", [make_daily_quote(1)])
    monitor._board.upsert(monitor._board.read().drop("open_quoted_at", "open_quote_id"))
    board_df = deliver(monitor, "odds_quotes", [make_daily_quote(0)])
    assert board_df.select("n_quotes", "open_odds", "last_odds").collect() == [
        (2, 2.0, 3.0)
    ]
