"""Edge-case test rows. All data is synthetic, including the malformed files."""

from datetime import datetime, timedelta
from itertools import product
from math import inf, nan

FIRST_ID = 9_000_000
# This local time does not exist in Sydney, the test session time zone (daylight saving gap).
KICKOFF = datetime(2025, 10, 5, 2, 30)
AS_OF = datetime(2026, 1, 19)
TICK = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
LEAGUE = "O'Odd \\ League/${env:HOME}"

_DATES = (
    str(KICKOFF),
    "2025-12-29 00:00:00",
    "2026-01-19 00:00:00",
    "2025-10-05 24:00:00",
    "2025-02-29 12:00:00",
    "2025-10-05 12:00:60",
    "2025-10-5 12:00:00",
    f"{KICKOFF}\n",
    f" {KICKOFF}",
    KICKOFF.isoformat(),
)
_LABELS = ("H", "\N{IDEOGRAPHIC SPACE}a\n", "NULL", " None ", "none", "é")
_VENUES = ('a "b", c\r\nd', "\\", " ", "#1", "\r", "n/a", "x" * 5000)
_PROBABILITIES = (
    (0.3, 0.3, 0.4),
    (0.35, 0.3, 0.35),
    (0.47, 0.04, 0.49),
    (0.45, 0.01, 0.54),
    (0.0, 0.0, 1.0),
    (0.0, 0.0, 0.0),
    (1.0, 1.0, 1.0),
    (0.2, 0.6, 0.2),
    (0.7, 0.1, 0.2),
    (1 / 3, 1 / 3, 1 / 3),
    (1 - 2**-53, 0.0, 0.0),
    (inf, 0.1, 0.1),
    (nan, 0.5, 0.5),
    (None, 0.5, 0.5),
    (-0.1, 0.5, 60.0),
)
_SCORES = (
    None,
    [],
    [1e308, -1e308, 0.0],
    [0.0, 0.0, 0.0, 0.0],
    [1.0, None, 2.0],
    [1.0, inf, 2.0],
)
_ODDS_HEADER = "match_id,odds_1_last,odds_x_last,odds_2_last"
_FILES = (
    (
        "odds.csv",
        f"{_ODDS_HEADER}\n77,2,3,4\n77.0,+.5,1e1,\n7.7e1, 2. ,1d,Infinity\n,1,1,1",
    ),
    ("odds.csv", f'\n\r\n{_ODDS_HEADER},match_id\r\n\r\n"0077","2,10",NA,-1,5\r\n'),
    ("odds.csv", f'{_ODDS_HEADER}\n1,"2""'),
    ("odds.csv", f"{_ODDS_HEADER}\n1,2,3,4,"),
    ("odds.csv", "\N{ZERO WIDTH NO-BREAK SPACE}\n"),
    (
        "fixtures.csv",
        'status,match_id\n"a\r\n\nb ""c""",9007199254740993.0\n5" gate,12.5\n \n""',
    ),
    (
        "fixtures.csv",
        "match_id,home_goals\n9223372036854775807,9223372036854775808\n-0,1e-1",
    ),
    ("Odds.csv", ",\n,"),
    ("readme.txt", None),
)

EDGE_CASE_ROWS = {
    "fixtures": [
        {
            "match_id": None if i % 11 == 10 else FIRST_ID + i // 2,
            "home_team_id": 1,
            "away_team_id": 1 + i % 3,
            "fixture_date_utc": date,
            "match_outcome": label,
            "venue_name": _VENUES[i % len(_VENUES)],
            "status": ("\tft ", "FT", None)[i % 3],
            "league": (LEAGUE, "Veldmark Union", None, "NA", "veldmark union")[i % 5],
            "home_goals": (2, 0, -1, None)[i % 4],
            "away_goals": (0, 0, 3)[i % 3],
        }
        for i, (date, label) in enumerate(product(_DATES, _LABELS))
    ]
    + [{"match_id": FIRST_ID + 99, "league": "One Match", "match_outcome": "D"}],
    "odds": [
        {
            "match_id": FIRST_ID + i // 2,
            "odds_1_last": home,
            "odds_x_last": draw,
            "odds_2_last": 4.0,
        }
        for i, (home, draw) in enumerate(
            product((2.0, 2.0, 1.0, inf, -2.0, nan), (3.0, 3.5, 0.0))
        )
    ],
    "weather": [
        {"match_id": FIRST_ID, "temperature_celsius": -0.0, "conditions": "null"},
        {"match_id": FIRST_ID, "wind_speed_kph": -inf, "humidity_percent": 1e-7},
        {"match_id": None, "temperature_celsius": 3.0},
    ],
    "xg_stats": [
        {"match_id": FIRST_ID + i, "home_xg": home, "away_xg": away}
        for i, (home, away) in enumerate(
            product((0.0, 100.0, nan, 100.5), (0.0, 100.0))
        )
    ],
    "referees": [{"match_id": FIRST_ID, "red_cards": 0}] * 3 + [{}],
    "squads": [
        {"match_id": FIRST_ID, "home_overall_rating": nan, "away_overall_rating": 70.0}
    ],
    "new_matches": [
        {
            "entry_id": -5,
            "match_outcome": "",
            "fixture_date_utc": "NA",
            "odds_1_last": nan,
        },
        {"entry_id": FIRST_ID},
    ],
    "raw_files": [
        {
            "file_id": FIRST_ID + i,
            "drop_id": FIRST_ID + i,
            "file_name": name,
            "extracted_at": (KICKOFF, KICKOFF - TICK, None)[i % 3],
            "delivered_at": KICKOFF + 6 * HOUR,
            "content": content,
        }
        for i, (name, content) in enumerate(_FILES)
    ],
    "forecasts": [
        {
            "match_id": FIRST_ID + i,
            "model_name": model,
            "league": LEAGUE if y_true != 3 else "Never Settled",
            "kickoff_utc": KICKOFF + timedelta(weeks=i % 5 * 3),
            "logged_at": KICKOFF,
            "y_true": y_true,
            **dict(zip(("proba_a", "proba_d", "proba_h"), proba)),
            "raw_scores": _SCORES[i % len(_SCORES)],
        }
        for i, (y_true, proba) in enumerate(product((0, 1, 2, 3, None), _PROBABILITIES))
        for model in ("gbm_cal", "gbm_raw", "gbm_cal")
    ],
    "odds_quotes": [
        {
            "quote_id": FIRST_ID + i,
            "match_id": FIRST_ID,
            "bookmaker": "Odd Book",
            "selection": "HAh"[i % 3],
            "quoted_at": KICKOFF + offset,
            "received_at": KICKOFF + offset + 6 * HOUR + TICK * (i % 4 == 0),
            "odds": odds,
        }
        for i, (offset, odds) in enumerate(
            product((-6 * HOUR, TICK, 0 * TICK), (2.5, 2.0, 3.0, 2.6, inf, 1.0, None))
        )
    ]
    * 2,
    "bet_positions": [
        {
            "position_id": FIRST_ID - i,
            "account_id": FIRST_ID,
            "match_id": FIRST_ID,
            "bookmaker": None if i % 7 == 6 else "Odd Book",
            "selection": "H",
            "cluster_name": ("a", "a", "A", "b", None)[i % 5],
            "opened_at": KICKOFF + open_offset,
            "closed_at": None if duration is None else KICKOFF + open_offset + duration,
            "stake_cents": 100,
            "bankroll_cents": (None, -50, 10_000, 9_999, 2**62)[i % 5],
            "quoted_odds": 2.0,
            "taken_odds": (1.99, 1.98, 2.6, inf)[i % 4],
            "profit_cents": (-100, 100, -100, None)[i % 4],
        }
        for i, (open_offset, duration, _) in enumerate(
            product(
                (0 * HOUR, HOUR, 6 * HOUR + TICK),
                (HOUR, 0 * HOUR, -HOUR, None),
                range(5),
            )
        )
    ],
    "heartbeats": [
        {
            "feed_id": FIRST_ID + i,
            "beat_at": AS_OF - seconds_ago * SECOND,
            "received_at": AS_OF,
        }
        for i, offsets in enumerate(((0, 60, 120.000001, 60), (60,), (60.5, -1), (-5,)))
        for seconds_ago in offsets
    ],
}
