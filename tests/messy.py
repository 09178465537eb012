"""Generate a small synthetic league of dirty data: name collisions, ties, nulls, duplicates and malformed values."""

import csv
import datetime
import io
import itertools
import random

from tests import made_up
from tests.support import LeagueFolder
from touchline.schemas import (
    BODY_PARTS,
    DATE,
    FLAG,
    METHODS,
    POSITIONS,
    TABLES,
    primary_key,
)

CLUB_NAMES = ["Ashby", "ashby", "Ashby ", "Élan", "Ｚ", "😀"]
PERSON_NAMES = ["Ann Lee", "ANN LÉE", "Anne Lee", "Bo", "Cy, Jr", "NA"]
VALUES_BY_COLUMN = {
    **dict.fromkeys(
        ["club", "home_club", "away_club", "stadium", "city"],
        CLUB_NAMES + CLUB_NAMES[:2] * 3,
    ),
    **dict.fromkeys(["member_id", "scorer_id", "assist_id"], range(-2, 30)),
    **dict.fromkeys(
        ["xg", "psxg", "xa", "psxg_against", "height"],
        ["0.00", "0.00", "0.50", "1.25", "-0.25"],
    ),
    **dict.fromkeys(
        ["possession", "market_value_euros", "weekly_wage_pounds"],
        ["50.00", "50.01", "-3.33", "100.01"],
    ),
    "match_id": range(-2, 120),
    "name": PERSON_NAMES,
    "nationality": ["Spain", "spain", ""],
    "position": [*POSITIONS, "defender"],
    "body_part": [*BODY_PARTS, ""],
    "method": [*METHODS, "Penalty "],
    "minutes": [0, -1, 90, 90, 90, 120],
    "minute": [1, 45, 46, 47, 90],
    "half": [1, 2],
    "yards_out": [18, 19],
    "goals_scored": [0, 1, 1, 2, -1],
}
NEW_MATCH_IDS = range(200, 215)
ROW_COUNTS = {
    "venue": 4,
    "club": 5,
    "fixture": 118,
    "club_stat": 1500,
    "goal": 900,
    "player_stat": 8000,
}


def fill_with_dirty_data(league: LeagueFolder, seed: int) -> str:
    rng = random.Random(seed)
    tables = {
        name: _random_rows(rng, name, ROW_COUNTS.get(name, 28)) for name in TABLES
    }
    tables["goal"] = [
        row for row in tables["goal"] if not _has_consistent_score(row)
    ] + _generate_goal_rows(rng, tables["club_stat"])
    for name in ("club_stat", "goal", "player_stat"):
        unloaded_match_ids = rng.sample(range(15), 9)
        tables[name] = [
            row for row in tables[name] if row["match_id"] not in unloaded_match_ids
        ]
    # Add new matches between two clubs that have every name registered, so that many name lookups succeed.
    registrations = enumerate(itertools.product(PERSON_NAMES[1:], CLUB_NAMES[:2]), 100)
    tables["club_member"] += [
        {"member_id": member_id, "name": name, "club": club}
        for member_id, (name, club) in registrations
    ]
    tables["fixture"] += [
        (match_id, None, *CLUB_NAMES[:2]) for match_id in NEW_MATCH_IDS
    ]
    pages = [_random_page(rng, page_id) for page_id in range(150)]
    files = (
        [_random_file(rng, file_id) for file_id in range(90)]
        + made_up.delivery(7)
        + made_up.delivery(8)
    )
    return league.fill(
        **tables, saved_page=pages + rng.sample(pages, 20), csv_file=files
    )


def _random_value(rng, column):
    if rng.random() < 0.06:
        return None
    if column.dataType == DATE:
        return str(
            datetime.date(2023, rng.choice([5, 6, 7, 8]), 1)
            + datetime.timedelta(rng.choice([-1, 0, 1, 29]))
        )
    return (
        rng.random() < 0.8
        if column.dataType == FLAG
        else rng.choice(VALUES_BY_COLUMN.get(column.name, range(-1, 4)))
    )


def _random_rows(rng, table_name, num_rows):
    key_column = primary_key(table_name)
    keys = rng.sample(
        (
            CLUB_NAMES
            if key_column == "name"
            else VALUES_BY_COLUMN.get(key_column, range(-5, 2 * num_rows))
        ),
        num_rows,
    )
    return [
        {column.name: _random_value(rng, column) for column in TABLES[table_name]}
        | {key_column: key}
        for key in keys
    ]


def _has_consistent_score(row):
    return (row["match_id"] or 0) >= 50


def _generate_goal_rows(rng, club_stat_rows):
    """Generate one row per goal in each club's latest loaded score, for matches that need consistent scores."""
    sorted_stats = sorted(
        filter(_has_consistent_score, club_stat_rows),
        key=lambda row: row["club_stat_id"],
    )
    latest_scores = {
        (row["match_id"], row["club"]): row["goals_scored"] or 0 for row in sorted_stats
    }
    match_club_keys = [
        key for key, goals in latest_scores.items() for _ in range(goals)
    ]
    return [
        goal | {"goal_id": goal["goal_id"] + 5000, "match_id": match_id, "club": club}
        for goal, (match_id, club) in zip(
            _random_rows(rng, "goal", len(match_club_keys)), match_club_keys
        )
    ]


def _random_file(rng, file_id):
    table_name = rng.choice([*TABLES, "goal", "contract", "player_stat"])
    columns = [
        column for column in TABLES[table_name] if rng.random() < 0.95
    ] or TABLES[table_name].fields
    if rng.random() < 0.5:
        columns = rng.sample(columns, len(columns))

    def random_cell(column):
        dirty_values = [
            "NULL",
            "NaN",
            " 7 ",
            "7.0",
            "45+2",
            'a "b",\r\nc',
            "x" * 101,
            "1e3",
            "999",
        ]
        return (
            rng.choice(dirty_values)
            if rng.random() < 0.5 / len(columns)
            else _random_value(rng, column)
        )

    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"]))
    writer.writerow(column.name for column in columns)
    writer.writerows(
        [*map(random_cell, columns), *["extra"] * (rng.random() < 0.1)]
        for _ in range(rng.randrange(25))
    )
    return made_up.make_file_row(
        file_id,
        table_name,
        buffer.getvalue(),
        rng.randrange(3),
        rng.choice(["North", "north"]),
    )


def _random_page(rng, page_id):
    def random_text(*typical_values):
        return rng.choice(
            [*typical_values, *typical_values, "", "&nbsp;2 ", "junk", "100.5"]
        )

    def random_list(factory, size_limit=6):
        return [factory() for _ in range(rng.randrange(size_limit))]

    def random_lineup():
        return random_list(
            lambda: rng.choice([*PERSON_NAMES, "", "Bench"]) + rng.choice(["", "*"]), 12
        )

    def random_stats_table():
        table_id = rng.choice(
            ["summary", "summary", "misc", "keeper_summary", "passing", "defense"]
        )
        rows = random_list(
            lambda: made_up.row(
                random_text(*PERSON_NAMES),
                touches=random_text(5),
                xg=random_text(0.125),
                fouls=random_text(1),
                gk_saves=3,
            )
        )
        return made_up.table(table_id, *rows)

    def random_shot_row():
        cells = {
            "player": random_text(*PERSON_NAMES) + rng.choice(["", " (pen)"]),
            "outcome": random_text("Goal", "Goal", "Saved"),
        }
        cells |= {
            "minute": random_text("45+1", 80),
            "xg_shot": random_text(0.3),
            "distance": random_text(9),
            "notes": random_text("Free Kick"),
        }
        cells |= {
            "sca_1_player": random_text(*PERSON_NAMES),
            "sca_1_type": random_text("Pass (Live)", "pass"),
            "body_part": random_text("Head"),
        }
        return made_up.row(
            **{name: value for name, value in cells.items() if rng.random() < 0.9}
        )

    def random_fixture_row():
        href = rng.choice([None, *(f"/{i}" for i in range(40))])
        return made_up.make_fixture_row_html(
            random_text("2023-06-01", "2024-01-05"),
            random_text(*CLUB_NAMES),
            random_text(*CLUB_NAMES),
            href,
        )

    def random_stadium_field():
        return random_text("Capacity:", "Built:", "Year Opened"), random_text(
            "1,900", '"12"'
        )

    kind = rng.choice(["report"] * 4 + ["schedule", "standings", "stadium"])
    match_id = None
    if kind == "report":
        url = f"https://stats.example/{rng.randrange(40)}"
        match_id = rng.choice([None, 999, *range(20), *NEW_MATCH_IDS])
        score = (random_text(0, 1), random_text(0, 1))
        possession = (random_text("55%"), random_text("45%"))
        html = made_up.make_report_html(
            score,
            possession,
            random_lineup(),
            random_lineup(),
            random_list(random_stats_table, 8),
            random_list(random_shot_row),
            random_list(random_shot_row),
        )
    elif kind == "schedule":
        url = rng.choice(CLUB_NAMES)
        html = made_up.make_page_html(
            made_up.table("league", *random_list(random_fixture_row, 30))
        )
    elif kind == "standings":
        url = rng.choice(CLUB_NAMES)
        html = made_up.make_standings_html(
            *random_list(lambda: f"/{rng.randrange(12)}/overview")
        )
    else:
        url = f"https://league.example/{rng.randrange(12)}/stadium"
        html = made_up.make_stadium_html(
            ",".join(random_list(lambda: random_text(*CLUB_NAMES), 4)),
            *random_list(random_stadium_field),
        )
    html = rng.choice([html] * 8 + [None, html[:-9]])
    return made_up.make_fetch_row(
        page_id, kind, html, url, match_id, f"2024-03-01T0{rng.randrange(3)}:30:00Z"
    )
