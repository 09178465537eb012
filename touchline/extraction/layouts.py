"""Where things stand on each kind of page. This is the one module to change when a site is redesigned.

The readers run inside tasks and only lift raw text off a page. Typing, name resolution and every football
rule are DataFrame operations in the modules that use them.
"""

from collections.abc import Callable
from typing import NamedTuple

from touchline.extraction.markup import Element

SCHEDULE = "schedule"
REPORT = "report"
STANDINGS = "standings"
STADIUM = "stadium"
HOME, AWAY = "home", "away"

# The measures that each family of statistics tables supplies; a table's id contains its family's name.
# Other families repeat some of the cells with other meanings, so a measure is read from its own family only.
FAMILY_MEASURES = {
    "summary": """
        minutes goals assists pens_made pens_attempted shots_attempted shots_on_target yellow_cards red_cards
        touches tackles interceptions blocks xg xa shot_creating_actions goal_creating_actions
        passes_attempted passes_completed dribbles_attempted dribbles_completed
    """.split(),
    "passing_types": "crosses throw_ins corner_kicks".split(),
    "defense": "shots_blocked passes_blocked clearances".split(),
    "misc": """
        fouls_committed fouls_drawn offsides pens_won pens_conceded own_goals recoveries
        aeriel_duels_won aeriel_duels_lost
    """.split(),
    "keeper": "sot_against goals_against saves psxg_against".split(),
}

# The names that report pages give a measure's cell, where they differ from the stored name.
DATA_STAT_NAMES = {
    "pens_attempted": "pens_att",
    "shots_attempted": "shots",
    "yellow_cards": "cards_yellow",
    "red_cards": "cards_red",
    "xa": "xg_assist",
    "shot_creating_actions": "sca",
    "goal_creating_actions": "gca",
    "passes_attempted": "passes",
    "dribbles_attempted": "take_ons",
    "dribbles_completed": "take_ons_won",
    "shots_blocked": "blocked_shots",
    "passes_blocked": "blocked_passes",
    "fouls_committed": "fouls",
    "fouls_drawn": "fouled",
    "recoveries": "ball_recoveries",
    "aeriel_duels_won": "aerials_won",
    "aeriel_duels_lost": "aerials_lost",
    "sot_against": "gk_shots_on_target_against",
    "goals_against": "gk_goals_against",
    "saves": "gk_saves",
    "psxg_against": "gk_psxg",
}


class PageSection(NamedTuple):
    """A part of one kind of page, and the column that ``read`` fills from it."""

    kind: str
    column: str
    data_type: str
    read: Callable[[Element], object]


def _find_fixture_table(page: Element) -> Element:
    return page.find("table", "stats_table")


def _find_league_table(page: Element) -> Element:
    return page.find("tbody", "league-table__tbody")


def _find_stadium_heading(page: Element) -> Element:
    return page.find("span", "club-header__club-stadium")


def _find_stadium_article(page: Element) -> Element:
    return page.find("article", data_ui_tab="Stadium Information")


def _find_scores(page: Element) -> list[Element]:
    return _home_away_pair(page.find("div", "scorebox").find_all("div", "score"))


def _find_possession(page: Element) -> list[Element]:
    rows = page.find("div", id="team_stats").find_all("tr")
    below = [row for label, row in zip(rows, rows[1:]) if label.text == "Possession"]
    return _home_away_pair(below[0].find_all("strong")) if below else []


def _find_lineups(page: Element) -> list[Element]:
    return _home_away_pair(
        [lineup for side in "ab" if (lineup := page.find("div", "lineup", id=side))]
    )


def _find_shot_section(page: Element) -> Element:
    return page.find("div", id="all_shots")


# What a page of each kind must hold, besides its closing tag, to be complete.
REQUIRED_ELEMENTS = {
    SCHEDULE: (_find_fixture_table,),
    STANDINGS: (_find_league_table,),
    STADIUM: (_find_stadium_heading, _find_stadium_article),
    REPORT: (_find_scores, _find_possession, _find_lineups, _find_shot_section),
}


def _home_away_pair(elements: list[Element]) -> list[Element]:
    """The home and the away side's element, or nothing unless there are both."""
    return elements[:2] if len(elements) >= 2 else []


def _find_data_rows(part: Element) -> list[Element]:
    return [
        row
        for row in part.find_all("tr")
        if "data-row" in row.attrs and "class" not in row.attrs
    ]


def _parse_cells(row: Element, tag: str = "td|th") -> dict[str, str]:
    return row.texts_by(tag, "data-stat")


def _find_stats_tables(part: Element, name: str) -> list[Element]:
    return [
        table
        for table in part.find_all("table", "stats_table")
        if name in table.attrs.get("id", "")
    ]


def _parse_fixture_rows(page: Element) -> list[tuple]:
    return [
        (
            _parse_cells(row),
            [(link.text, link.attrs.get("href")) for link in row.find_all("a")],
        )
        for row in _find_data_rows(_find_fixture_table(page))
    ]


def _parse_club_links(page: Element) -> list[str | None]:
    return [
        cell.find("a").attrs.get("href")
        for cell in _find_league_table(page).find_all("td", "team", scope="row")
    ]


def _parse_stadium_facts(page: Element) -> tuple:
    paragraphs = _find_stadium_article(page).find_all("p")
    return _find_stadium_heading(page).text, [
        (paragraph.find("strong").text, paragraph.text) for paragraph in paragraphs
    ]


def _parse_scoreboard(page: Element) -> list[tuple]:
    sides = zip((HOME, AWAY), _find_scores(page), _find_possession(page))
    return [(side, goals.text, share.text) for side, goals, share in sides]


def _parse_team_sheets(page: Element) -> list[tuple]:
    return [
        (
            side,
            [
                (
                    row.find("th").text,
                    row.find("a").text,
                    bool(row.find("div", "substitute_in")),
                )
                for row in rows
            ],
        )
        for side, rows in zip(
            (HOME, AWAY), (lineup.find_all("tr") for lineup in _find_lineups(page))
        )
    ]


def _find_statistics_rows(page: Element) -> list[tuple]:
    return [
        (family, table_no, row_no, row)
        for family in FAMILY_MEASURES
        for table_no, table in enumerate(_find_stats_tables(page, family), 1)
        for row_no, row in enumerate(_find_data_rows(table.find("tbody")), 1)
    ]


def _parse_statistics(page: Element) -> list[tuple]:
    rows = []
    for family, table_no, _, row in _find_statistics_rows(page):
        cells = _parse_cells(row)
        texts = [
            cells.get(DATA_STAT_NAMES.get(measure, measure))
            for measure in FAMILY_MEASURES[family]
        ]
        rows.append((family, table_no, cells.get("player"), texts))
    return rows


def _parse_statistics_grid(page: Element) -> list[tuple]:
    return [
        (*place, _parse_cells(row, "th").get("player"), _parse_cells(row, "td"))
        for *place, row in _find_statistics_rows(page)
    ]


def _parse_shots(page: Element) -> list[tuple]:
    tables = [
        table
        for table in _find_stats_tables(_find_shot_section(page), "shots")
        if "all" not in table.attrs["id"]
    ]
    return [
        (table_no, _parse_cells(row))
        for table_no, table in enumerate(tables, 1)
        for row in table.find("tbody").find_all("tr")
        if "data-row" in row.attrs
    ]


def _struct_array_ddl(fields: str) -> str:
    return f"array<struct<{fields}>>"


_CELLS_DDL = "cells map<string, string>"
_TABLE_KEY_DDL = "family string, table_no int"

FIXTURE_ROWS = PageSection(
    SCHEDULE,
    "fixture_rows",
    _struct_array_ddl(
        f"{_CELLS_DDL}, links {_struct_array_ddl('text string, href string')}"
    ),
    _parse_fixture_rows,
)
CLUB_LINKS = PageSection(STANDINGS, "club_links", "array<string>", _parse_club_links)
STADIUM_FACTS = PageSection(
    STADIUM,
    "stadium",
    f"struct<heading string, facts {_struct_array_ddl('label string, text string')}>",
    _parse_stadium_facts,
)
SCOREBOARD = PageSection(
    REPORT,
    "scoreboard",
    _struct_array_ddl("side string, goals string, possession string"),
    _parse_scoreboard,
)
TEAM_SHEETS = PageSection(
    REPORT,
    "team_sheets",
    _struct_array_ddl(
        f"side string, rows {_struct_array_ddl('heading string, player_name string, substituted boolean')}"
    ),
    _parse_team_sheets,
)
STATISTICS = PageSection(
    REPORT,
    "statistics",
    _struct_array_ddl(f"{_TABLE_KEY_DDL}, player_name string, texts array<string>"),
    _parse_statistics,
)
STATISTICS_GRID = PageSection(
    REPORT,
    "grid",
    _struct_array_ddl(
        f"{_TABLE_KEY_DDL}, row_no int, player_name string, {_CELLS_DDL}"
    ),
    _parse_statistics_grid,
)
SHOTS = PageSection(
    REPORT, "shots", _struct_array_ddl(f"table_no int, {_CELLS_DDL}"), _parse_shots
)
