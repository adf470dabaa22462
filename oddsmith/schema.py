"""Input table schemas and the column groups shared across jobs.

A schema maps column names to Spark SQL types, in column order. Timestamps are timezone-naive and
stored in UTC.
"""

from collections.abc import Mapping

from oddsmith.functions.sql import quoted

Schema = Mapping[str, str]

KEY = "match_id"
LABEL = "match_outcome"

# The score determines the label, so it is never imputed or used as a feature.
SCORE_COLUMNS = ("home_goals", "away_goals")

# Away win, draw, home win. A class's index is its position here.
CLASSES = ("A", "D", "H")

# Bookmakers list home, draw, away: the reverse of the class order, so map the two by name.
ODDS_BY_CLASS = {"H": "odds_1_last", "D": "odds_x_last", "A": "odds_2_last"}

TABLES: dict[str, Schema] = {
    "fixtures": {
        "match_id": "bigint",
        "home_team_id": "bigint",
        "away_team_id": "bigint",
        "fixture_date_utc": "string",
        "match_outcome": "string",
        "home_team_name": "string",
        "away_team_name": "string",
        "venue_name": "string",
        "status": "string",
        "league": "string",
        "home_goals": "bigint",
        "away_goals": "bigint",
    },
    "odds": {
        "match_id": "bigint",
        "odds_1_last": "double",
        "odds_x_last": "double",
        "odds_2_last": "double",
    },
    "weather": {
        "match_id": "bigint",
        "temperature_celsius": "double",
        "humidity_percent": "double",
        "wind_speed_kph": "double",
        "conditions": "string",
    },
    "xg_stats": {
        "match_id": "bigint",
        "home_xg": "double",
        "away_xg": "double",
        "home_shots": "bigint",
        "away_shots": "bigint",
        "home_shots_on_target": "bigint",
        "away_shots_on_target": "bigint",
    },
    "referees": {
        "match_id": "bigint",
        "referee_id": "bigint",
        "yellow_cards": "bigint",
        "red_cards": "bigint",
    },
    "squads": {
        "match_id": "bigint",
        "home_overall_rating": "double",
        "away_overall_rating": "double",
    },
    "new_matches": {
        "entry_id": "bigint",
        "fixture_date_utc": "string",
        "away_team_id": "bigint",
        "home_team_id": "bigint",
        "match_outcome": "string",
        "odds_1_last": "double",
        "odds_x_last": "double",
        "odds_2_last": "double",
        "remark": "string",
    },
    "raw_files": {
        "file_id": "bigint",
        "drop_id": "bigint",
        "file_name": "string",
        "extracted_at": "timestamp_ntz",
        "delivered_at": "timestamp_ntz",
        "content": "string",
    },
    "forecasts": {
        "match_id": "bigint",
        "model_name": "string",
        "league": "string",
        "kickoff_utc": "timestamp_ntz",
        "logged_at": "timestamp_ntz",
        "y_true": "int",
        "proba_a": "double",
        "proba_d": "double",
        "proba_h": "double",
        "raw_scores": "array<double>",
    },
    "odds_quotes": {
        "quote_id": "bigint",
        "match_id": "bigint",
        "bookmaker": "string",
        "selection": "string",
        "quoted_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "odds": "double",
    },
    "bet_positions": {
        "position_id": "bigint",
        "account_id": "bigint",
        "match_id": "bigint",
        "bookmaker": "string",
        "selection": "string",
        "cluster_name": "string",
        "opened_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
        "stake_cents": "bigint",
        "bankroll_cents": "bigint",
        "quoted_odds": "double",
        "taken_odds": "double",
        "profit_cents": "bigint",
    },
    "heartbeats": {
        "feed_id": "bigint",
        "source_name": "string",
        "beat_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
}

# The six match sources in join order, mapped to their table names.
SOURCE_TABLES = {
    "fixtures": "fixtures",
    "odds": "odds",
    "weather": "weather",
    "xg": "xg_stats",
    "referees": "referees",
    "squads": "squads",
}
SOURCES: dict[str, Schema] = {
    source: TABLES[table] for source, table in SOURCE_TABLES.items()
}
SIDE_SOURCES = ("odds", "weather", "xg", "referees", "squads")
PRE_MATCH_SOURCES = ("odds", "weather", "squads")


def get_measure_columns(*sources: str) -> tuple[str, ...]:
    """Return the numeric columns of the given sources, excluding IDs."""
    return tuple(
        name
        for source in sources
        for name, data_type in SOURCES[source].items()
        if data_type != "string" and not name.endswith("_id")
    )


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


MEASURE_COLUMNS = get_measure_columns(*SIDE_SOURCES)
PRE_MATCH_MEASURE_COLUMNS = get_measure_columns(*PRE_MATCH_SOURCES)
ODDS_COLUMNS = get_measure_columns("odds")
INVERSE_ODDS_COLUMNS = {name: f"{name}_inv" for name in ODDS_COLUMNS}
MODEL_FEATURES = (*MEASURE_COLUMNS, *INVERSE_ODDS_COLUMNS.values())

# Name prefixes of the expected-goals columns.
XG_PREFIXES = ("home_xg", "away_xg", "home_shots", "away_shots")

FEATURE_TABLE_SCHEMA: Schema = {
    **{
        name: data_type
        for schema in SOURCES.values()
        for name, data_type in schema.items()
    },
    **dict.fromkeys(INVERSE_ODDS_COLUMNS.values(), "double"),
}
REPAIRED_FEATURE_TABLE_SCHEMA: Schema = {
    **FEATURE_TABLE_SCHEMA,
    **dict.fromkeys(MODEL_FEATURES, "double"),
}
