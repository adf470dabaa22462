"""Queries that analyze live odds quotes and compare bet positions against them."""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators import quotes
from oddsmith.operators.fixtures import kickoffs
from oddsmith.settings import RiskLimits
from oddsmith.sources.catalog import read_table


def _load_quotes_and_kickoffs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    fixtures_df = read_table(spark, data_dir, "fixtures")
    return read_table(spark, data_dir, "odds_quotes"), kickoffs(fixtures_df)


def open_close_last_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening, closing and latest odds per match, bookmaker and selection."""
    return quotes.open_close_last(*_load_quotes_and_kickoffs(spark, data_dir))


def late_line_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each selection's line movement in the six hours before kickoff."""
    return quotes.late_line_moves(*_load_quotes_and_kickoffs(spark, data_dir))


def closing_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's closing line value (CLV) and flag whether it meets the target."""
    positions_df = read_table(spark, data_dir, "bet_positions")
    clv_df = quotes.closing_line_value(
        positions_df, *_load_quotes_and_kickoffs(spark, data_dir)
    )
    return clv_df.select(
        "position_id", "account_id", "close_odds", "clv", "meets_target"
    )


def closing_line_report(
    spark: SparkSession, data_dir: str, target: float = 1.0
) -> DataFrame:
    """Report mean closing line value against the target for each account and week."""
    positions_df = read_table(spark, data_dir, "bet_positions")
    clv_df = quotes.closing_line_value(
        positions_df, *_load_quotes_and_kickoffs(spark, data_dir)
    )
    return quotes.closing_line_report(clv_df, target)


def market_slippage(
    spark: SparkSession, data_dir: str, limits: RiskLimits = RiskLimits()
) -> DataFrame:
    """Compute each position's slippage against its bookmaker's quote as of the time it opened."""
    positions_df = read_table(spark, data_dir, "bet_positions")
    return quotes.market_slippage(
        positions_df, read_table(spark, data_dir, "odds_quotes"), limits
    )


def approx_quote_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly match coverage and delivery latency for each bookmaker's feed."""
    return quotes.feed_freshness(read_table(spark, data_dir, "odds_quotes"))
