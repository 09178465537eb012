"""Synthetic HTML pages and CSV files for tests, including deliberately malformed ones."""

from tests.support import LeagueFolder
from touchline.schemas import TABLES

DEFAULT_TIMESTAMP = "2024-03-01T12:00:00Z"


def make_fetch_row(
    page_id,
    kind,
    html,
    url="https://stats.example/page",
    match_id=None,
    at=DEFAULT_TIMESTAMP,
):
    return page_id, kind, url, match_id, at, html


def make_page_html(*fragments):
    return f"<html><body>{''.join(fragments)}</body></html>"


def row(heading=None, attrs='data-row="0"', **cells):
    header_cell = "" if heading is None else f'<th data-stat="player">{heading}</th>'
    return (
        f"<tr {attrs}>{header_cell}"
        + "".join(f'<td data-stat="{name}">{text}</td>' for name, text in cells.items())
        + "</tr>"
    )


def table(table_id, *rows):
    return f'<table class="stats_table" id="{table_id}"><tbody>{"".join(rows)}</tbody></table>'


def make_fixture_row_html(date, home, away, href=None):
    return row(
        date=date,
        home_team=home,
        away_team=away,
        report=f'<a href="{href}">Match Report</a>' if href else "",
    )


def make_lineup_html(lineup_id, names):
    """Build a lineup table. A trailing * on a name adds the substitution icon; "Bench" adds the substitutes header."""
    icon = '<div class="icon substitute_in"></div>'
    cells = (
        (
            "<th>Bench</th>"
            if name == "Bench"
            else f"<td><a>{name.rstrip('*')}</a>{icon * name.endswith('*')}</td>"
        )
        for name in names
    )
    return f'<div class="lineup" id="{lineup_id}"><table>{"".join(f"<tr>{cell}</tr>" for cell in cells)}</table></div>'


def make_report_html(
    score=(1, 0),
    possession=("60%", "40%"),
    home=(),
    away=(),
    tables=(),
    home_shots=(),
    away_shots=(),
):
    return make_page_html(
        '<div class="scorebox">'
        + "".join(f'<div><div class="score">{goals}</div></div>' for goals in score)
        + "</div>",
        make_lineup_html("a", home),
        make_lineup_html("b", away),
        '<div id="team_stats"><table><tr><th>Possession</th></tr><tr>',
        *(f"<td><strong>{percentage}</strong></td>" for percentage in possession),
        "</tr></table></div>",
        *tables,
        '<div id="all_shots">',
        table("shots_all", *home_shots, *away_shots),
        table("shots_1", *home_shots),
        table("shots_2", *away_shots),
        "</div>",
    )


def make_standings_html(*hrefs):
    rows_html = "".join(
        f'<tr><td class="team" scope="row"><a href="{href}">Club</a></td></tr>'
        for href in hrefs
    )
    return make_page_html(
        f'<table><tbody class="league-table__tbody">{rows_html}</tbody></table>'
    )


def make_stadium_html(heading, *fields):
    paragraphs = "".join(
        f"<p><strong>{label}</strong> {value}</p>" for label, value in fields
    )
    return make_page_html(
        f'<span class="club-header__club-stadium">{heading}</span>',
        f'<article data-ui-tab="Stadium Information">{paragraphs}</article>',
        "<p><strong>Built:</strong> 1999</p>",
    )


def make_file_row(file_id, table_name, content, delivery=1, league="North"):
    return file_id, league, delivery, table_name, DEFAULT_TIMESTAMP, content


VALID_FILES = {
    **{name: ",".join(schema.names) for name, schema in TABLES.items()},
    "venue": "name,capacity\nMill Lane,900\n",
    "club": "stadium,name\nMill Lane,Ashby\nNULL,Brook\n,Crewe\n",
    "club_member": "member_id,name,club\n7.0,Ann Lee,Ashby\n",
    "fixture": "match_id,date,home_club,away_club\n1,2024-02-29,Ashby,Brook\n",
    "goal": "goal_id,minute,match_id,scorer_id,assist_id\n1,12,1,7,NA\n",
}


def delivery(delivery_number, league="North", first_id=None, **overrides):
    """Build a delivery of ten valid CSV files, with per-table content overrides. An override of None omits the file."""
    files = [
        (name, content)
        for name, content in {**VALID_FILES, **overrides}.items()
        if content is not None
    ]
    return [
        make_file_row(file_id, *file, delivery_number, league)
        for file_id, file in enumerate(files, first_id or delivery_number * 100)
    ]


def fill_two_club_league(league: LeagueFolder, *pages) -> str:
    """Populate a league with Ashby (members 1-3), Brook (members 4-5), matches 1-4 between them and the given pages."""
    members = [
        ("Ann Lee", "Ashby"),
        ("Bo O'Neil", "Ashby"),
        ("Ann Lee", "Ashby"),
        ("Cy Díaz", "Brook"),
        ("Di Fox", "Brook"),
    ]
    return league.fill(
        club_member=[
            (member_id, name, None, None, club)
            for member_id, (name, club) in enumerate(members, 1)
        ],
        fixture=[
            (match_id, f"2024-02-0{match_id}", "Ashby", "Brook")
            for match_id in range(1, 5)
        ],
        saved_page=pages,
    )


ONE_NIL_REPORT = make_report_html(
    home=["Ann Lee", "Bo O&#x27;Neil"],
    away=["Cy Díaz", "Stranger"],
    tables=[
        table("home_summary", row("Ann Lee", touches=30)),
        table("away_summary", row("Cy Díaz", touches=12)),
    ],
    home_shots=[row(minute="45+2", player="Ann Lee", outcome="Goal")],
)
