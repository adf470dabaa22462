"""Streaming monitors for live quotes."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from oddsmith.functions.times import utc_date, start_of_week
from oddsmith.operators import quotes
from oddsmith.operators.frames import derive, project
from oddsmith.schema import KEY, TABLES
from oddsmith.session import run_concurrently
from oddsmith.settings import FRESHNESS_THRESHOLD
from oddsmith.sources.filesystem import FileSystem
from oddsmith.sources.partitioned import PartitionedTable
from oddsmith.sources.scratch import ScratchSpace
from oddsmith.streaming.monitor import StreamMonitor

_LINE_KEY_SCHEMA = {KEY: "bigint", "bookmaker": "string", "selection": "string"}
_QUOTE_SCHEMA = {
    "quote_id": "bigint",
    **_LINE_KEY_SCHEMA,
    "quoted_at": "timestamp_ntz",
    "odds": "double",
}
_LINE_AGGREGATIONS = {"days": "collect_set(quoted_on)", **quotes.OPENING_QUOTE}


@dataclass(frozen=True)
class QuoteBoard(StreamMonitor):
    """Track the opening and latest odds of each line, and quarantine stale or invalid quotes.

    Accepted quotes are deduplicated and stored by date and match, and each micro-batch merges its
    new quotes into the board. If a run is interrupted between the two writes, that batch's lines
    are recomputed from the stored quotes. To support this, the board records the dates on which
    each line was quoted.
    """

    freshness: timedelta = FRESHNESS_THRESHOLD

    def start(self, stream: DataFrame) -> StreamingQuery:
        """Start the streaming query over quotes."""
        dated_df = derive(
            stream,
            quoted_on=utc_date("quoted_at"),
            week_start=start_of_week("quoted_at"),
        )
        return self._for_each_batch(dated_df, "quote_board", self._sort_out)

    def result(self) -> DataFrame:
        """Return one row per betting line."""
        return self._board.read().drop("days", *quotes.OPENING_QUOTE)

    def quarantined(self) -> DataFrame:
        """Return the deduplicated rejected quotes with their rejection reasons."""
        return self._quarantine.read().drop("week_start")

    @property
    def _accepted(self) -> PartitionedTable:
        schema = {**_QUOTE_SCHEMA, "quoted_on": "date"}
        return self._table("accepted_quotes", schema, ["quote_id"], "quoted_on", [KEY])

    @property
    def _board(self) -> PartitionedTable:
        schema = {
            **_LINE_KEY_SCHEMA,
            "n_quotes": "bigint",
            "open_odds": "double",
            "last_odds": "double",
            "last_quoted_at": "timestamp_ntz",
            "last_quote_id": "bigint",
            "days": "array<date>",
            "open_quoted_at": "timestamp_ntz",
            "open_quote_id": "bigint",
        }
        return self._table("quote_board", schema, quotes.LINE, bucket_by=[KEY])

    @property
    def _quarantine(self) -> PartitionedTable:
        schema = {**TABLES["odds_quotes"], "reason": "string", "week_start": "date"}
        return self._table("quote_quarantine", schema, ["quote_id"], "week_start")

    def _sort_out(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._post(quotes.fresh_quotes(batch_df, self.freshness)),
            lambda: self._quarantine.append_new(
                quotes.rejected_quotes(batch_df, self.freshness)
            ),
        )

    def _post(self, accepted_df: DataFrame) -> None:
        """Store the accepted quotes and update their lines on the board.

        The name of an empty marker directory records whether the two tables are consistent.
        """
        fs = FileSystem(self.spark, self._board.path)
        pending_marker, commit_marker = (
            f"{self._board.path}/{name}" for name in ("_posting", "_posted")
        )
        is_consistent = fs.exists(commit_marker) or not fs.exists(self._accepted.path)
        if fs.exists(commit_marker):
            fs.move(commit_marker, pending_marker)
        else:
            fs.make_folder(pending_marker)
        if is_consistent:
            self._add_unseen(accepted_df)
        else:
            self._accepted.append_new(accepted_df)
            self._board.merge(
                accepted_df,
                lambda existing_df: self._requoted(existing_df, accepted_df),
            )
        fs.move(pending_marker, commit_marker)

    def _add_unseen(self, accepted_df: DataFrame) -> None:
        with ScratchSpace(self.spark) as scratch:
            new_quotes_df = scratch.table(self._accepted.unseen(accepted_df))
            updates_df, _ = run_concurrently(
                self.spark,
                lambda: scratch.table(
                    quotes.quote_board(new_quotes_df, **_LINE_AGGREGATIONS)
                ),
                lambda: self._accepted.append(new_quotes_df),
            )

            def merge_updates(lines_df: DataFrame) -> DataFrame:
                existing_df = scratch.table(lines_df)
                # Lines stored without an opening timestamp cannot be merged incrementally.
                if not existing_df.filter("open_quoted_at IS NULL").isEmpty():
                    return self._requoted(existing_df, new_quotes_df)
                days_expr = "array_distinct(flatten(collect_list(days)))"
                return quotes.merge_boards(
                    existing_df.unionByName(updates_df), days=days_expr
                )

            self._board.merge(updates_df, merge_updates)

    def _requoted(self, existing_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
        """Recompute the lines affected by the accepted quotes from their full stored history."""
        line_dates_df = project(existing_df, *quotes.LINE, quoted_on="explode(days)")
        history_df = self._accepted.matching(
            line_dates_df.union(accepted_df.select(line_dates_df.columns))
        )
        return quotes.quote_board(history_df, **_LINE_AGGREGATIONS)


@dataclass(frozen=True)
class ValueAlerts(StreamMonitor):
    """Emit an alert for each fresh pre-match quote that is a value bet under the given forecasts.

    ``forecasts`` must have one valid row per match, including the kickoff time. Quotes are
    evaluated first, and only the resulting alerts are deduplicated against those stored for the
    same dates.
    """

    forecasts: DataFrame
    freshness: timedelta = FRESHNESS_THRESHOLD

    def start(self, stream: DataFrame) -> StreamingQuery:
        """Start the streaming query over quotes."""
        fresh_df = quotes.fresh_quotes(stream, self.freshness)
        return self._for_each_batch(fresh_df, "value_alerts", self._alert)

    def result(self) -> DataFrame:
        """Return one row per quote that triggered an alert."""
        return self._alerts.read().drop("quoted_on")

    @property
    def _alerts(self) -> PartitionedTable:
        schema = {**_QUOTE_SCHEMA, "mp": "double", "ev": "double", "quoted_on": "date"}
        return self._table("value_alerts", schema, ["quote_id"], "quoted_on")

    def _alert(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = derive(
            quotes.value_alerts(batch_df, self.forecasts),
            quoted_on=utc_date("quoted_at"),
        )
        with ScratchSpace(self.spark) as scratch:
            self._alerts.append_new(scratch.table(alerts_df))
