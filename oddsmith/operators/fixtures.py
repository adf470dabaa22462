"""Fixture operators: kickoff times, match results, surrogate keys and score validation."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from oddsmith.functions.sql import literal, quoted, struct
from oddsmith.functions.text import parse_class_label, to_whole_number
from oddsmith.functions.times import parse_timestamp
from oddsmith.operators.frames import aggregate, derive, explode_rows, project
from oddsmith.operators.ordering import number_rows
from oddsmith.schema import CLASSES, KEY, LABEL


def with_kickoff(fixtures: DataFrame) -> DataFrame:
    """Add ``kickoff_utc``, which is null where the date string cannot be parsed."""
    return derive(fixtures, kickoff_utc=parse_timestamp("fixture_date_utc"))


def dated(fixtures: DataFrame) -> DataFrame:
    """Add ``kickoff_utc`` and drop rows without a valid date."""
    return with_kickoff(fixtures).filter("kickoff_utc IS NOT NULL")


def kickoffs(fixtures: DataFrame) -> DataFrame:
    """Return the earliest kickoff for each match that has a valid date."""
    earliest = aggregate(with_kickoff(fixtures), [KEY], kickoff_utc="min(kickoff_utc)")
    return earliest.filter(f"{KEY} IS NOT NULL AND kickoff_utc IS NOT NULL")


def get_match_results(fixtures: DataFrame) -> DataFrame:
    """Return one ``result`` per match, null if its labels conflict or none is valid."""
    labels = project(fixtures, KEY, label=parse_class_label(LABEL, CLASSES))
    flags = aggregate(
        labels, [KEY], **{c: f"count_if(label = {literal(c)}) > 0" for c in CLASSES}
    )
    when_clauses = " ".join(f"WHEN {label} THEN {literal(label)}" for label in CLASSES)
    n_labels = " + ".join(f"int({label})" for label in CLASSES)
    return project(
        flags, KEY, result=f"CASE WHEN {n_labels} > 1 THEN NULL {when_clauses} END"
    )


def recent_window(
    fixtures: DataFrame, league: str, as_of: datetime, weeks: int = 3
) -> DataFrame:
    """Return a league's fixtures that kicked off in the ``weeks`` up to and including ``as_of``."""
    start = as_of - timedelta(weeks=weeks)
    # Valid dates sort lexicographically, so a range filter on the string enables row group pruning.
    start_date = start - timedelta(days=1)
    end_date = as_of + timedelta(days=2)
    candidates = fixtures.filter(
        f"league = {literal(league)} "
        f"AND fixture_date_utc >= '{start_date.date()}' AND fixture_date_utc < '{end_date.date()}'"
    )
    return with_kickoff(candidates).filter(
        f"kickoff_utc > {literal(start)} AND kickoff_utc <= {literal(as_of)}"
    )


def filter_key_cutoff(df: DataFrame, cutoff: int, key: str = KEY) -> DataFrame:
    """Keep rows whose key is a whole number of at most ``cutoff``, leaving values unchanged."""
    is_string = dict(df.dtypes)[key] == "string"
    return df.filter(
        f"{to_whole_number(quoted(key)) if is_string else quoted(key)} <= {cutoff}"
    )


def assign_surrogate_keys(
    new_df: DataFrame,
    existing_df: DataFrame | None,
    key: str = KEY,
    order: str = "entry_id",
) -> DataFrame:
    """Assign sequential keys after the maximum existing key, ordered by a unique column."""
    max_key = (
        None if existing_df is None else existing_df.agg({key: "max"}).collect()[0][0]
    )
    numbered = number_rows(new_df, [], [order], "_position")
    return derive(numbered, **{key: f"_position + {max_key or 0}L"}).drop("_position")


def wrong_scores(fixtures: DataFrame) -> DataFrame:
    """Validate scores, returning one row per match and issue with the affected row count.

    The issues are ``NEGATIVE_GOALS``, ``LABEL_MISMATCH`` (the label disagrees with the score),
    ``NO_RESULT`` (finished, but without a label or a score) and ``CONFLICT`` (conflicting labels).
    """
    parsed = derive(
        fixtures.filter(f"{KEY} IS NOT NULL"),
        label=parse_class_label(LABEL, CLASSES),
        by_score="""CASE
            WHEN home_goals < 0 OR away_goals < 0 THEN NULL
            WHEN home_goals > away_goals THEN 'H'
            WHEN home_goals < away_goals THEN 'A'
            WHEN home_goals = away_goals THEN 'D'
        END""",
        finished=f"{parse_class_label('status', ['FT'])} IS NOT NULL",
    )
    issues = {
        "NEGATIVE_GOALS": "count_if(home_goals < 0 OR away_goals < 0)",
        "LABEL_MISMATCH": "count_if(label <> by_score)",
        "NO_RESULT": "count_if(finished AND (label IS NULL OR by_score IS NULL))",
        "CONFLICT": "IF(min(ascii(label)) < max(ascii(label)), count(label), 0L)",
    }
    structs = (struct(issue=literal(issue), n_rows=issue) for issue in issues)
    return explode_rows(aggregate(parsed, [KEY], **issues), [KEY], structs).filter(
        "n_rows > 0"
    )
