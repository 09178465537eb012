from functools import cache, cached_property
from html.parser import HTMLParser

from tests.by_hand.values import parse_clock, edit_distance, fold, read
from tests.support import read_input_rows
from touchline.schemas import DATE, INT, MEASURES, PERCENT, TABLES, XG

# Source fields (data-stat attributes) for each stats table family, written as source=target where the column is renamed.
FIELD_MAP = {
    "summary": """minutes goals assists pens_made pens_att=pens_attempted shots=shots_attempted shots_on_target
        cards_yellow=yellow_cards cards_red=red_cards touches tackles interceptions blocks xg xg_assist=xa
        sca=shot_creating_actions gca=goal_creating_actions passes=passes_attempted passes_completed
        take_ons=dribbles_attempted take_ons_won=dribbles_completed""",
    "passing_types": "crosses throw_ins corner_kicks",
    "defense": "blocked_shots=shots_blocked blocked_passes=passes_blocked clearances",
    "misc": """fouls=fouls_committed fouled=fouls_drawn offsides pens_won pens_conceded own_goals
        ball_recoveries=recoveries aerials_won=aeriel_duels_won aerials_lost=aeriel_duels_lost""",
    "keeper": """gk_shots_on_target_against=sot_against gk_goals_against=goals_against gk_saves=saves
        gk_psxg=psxg_against""",
}
SIDES = ("home", "away")


class Node:
    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = dict(attrs)
        self.children = []

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def all(self, tags, css_class=None, attrs=None):
        return [
            node
            for node in self.walk()
            if isinstance(node, Node)
            and node.tag in tags.split()
            and (
                css_class is None
                or css_class in (node.attrs.get("class") or "").split()
            )
            and (attrs or {}).items() <= node.attrs.items()
        ]

    def one(self, *selector, **options):
        return next(iter(self.all(*selector, **options)), None)

    @property
    def text(self):
        return "".join(node for node in self.walk() if isinstance(node, str)).strip()

    def cells(self, tags="th td"):
        text_by_stat = {}
        for cell in self.all(tags):
            if "data-stat" in cell.attrs:
                text_by_stat.setdefault(cell.attrs["data-stat"], cell.text or None)
        return text_by_stat

    def data_rows(self):
        return [
            row
            for row in self.all("tr")
            if "data-row" in row.attrs and "class" not in row.attrs
        ]

    @property
    def body(self):
        return self.one("tbody") or Node("tbody", {})


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.open = [Node("page", {})]
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.open[-1].children.append(node := Node(tag, attrs))
        if tag not in ("br", "img", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if tag in [node.tag for node in self.open]:
            while self.open.pop().tag != tag:
                continue

    def handle_data(self, data):
        if self.open[-1].tag != "script":
            self.open[-1].children.append(data)


def find_possession_elements(tree):
    team_stats = tree.one("div", attrs={"id": "team_stats"})
    rows = team_stats.all("tr") if team_stats else []
    return next(
        (
            rows[i + 1].all("strong")
            for i in range(len(rows) - 1)
            if rows[i].text == "Possession"
        ),
        [],
    )


def is_page_complete(page_type, html, tree):
    if "</html>" not in html:
        return False
    if page_type == "report":
        scorebox = tree.one("div", "scorebox")
        sections = [tree.one("div", "lineup", {"id": side}) for side in "ab"] + [
            tree.one("div", attrs={"id": "all_shots"})
        ]
        return bool(
            scorebox
            and len(scorebox.all("div", "score")) > 1
            and len(find_possession_elements(tree)) > 1
            and all(sections)
        )
    required_selectors = {
        "schedule": [("table", "stats_table")],
        "standings": [("tbody", "league-table__tbody")],
        "stadium": [
            ("span", "club-header__club-stadium"),
            ("article", None, {"data-ui-tab": "Stadium Information"}),
        ],
    }
    return all(
        tree.one(*selector) for selector in required_selectors.get(page_type, [])
    )


def parse_scoreboard(tree):
    scores = tree.one("div", "scorebox").all("div", "score")
    return [
        (
            read(scores[i].text, INT),
            read(find_possession_elements(tree)[i].text.strip("%"), PERCENT),
        )
        for i in (0, 1)
    ]


def parse_statistics(tree):
    for family in FIELD_MAP:
        tables = [
            table
            for table in tree.all("table", "stats_table")
            if family in table.attrs.get("id", "")
        ]
        for table_no, table in enumerate(tables, 1):
            for row_no, row in enumerate(table.body.data_rows(), 1):
                yield family, table_no, row_no, row


def shots(tree):
    tables = tree.one("div", attrs={"id": "all_shots"}).all("table", "stats_table")
    tables = [
        table
        for table in tables
        if "shots" in table.attrs.get("id", "") and "all" not in table.attrs["id"]
    ]
    for index, table in enumerate(tables):
        for get_cell in (
            row.cells().get for row in table.body.all("tr") if "data-row" in row.attrs
        ):
            if get_cell("outcome"):
                player, (minute, half) = get_cell("player") or "", parse_clock(
                    get_cell("minute")
                )
                default_method = "Penalty" if "(pen)" in player else "Open Play"
                yield {
                    "side": SIDES[index > 0],
                    "player_name": player.partition(" (")[0] or None,
                    "minute": minute,
                    "half": half,
                    "xg": read(get_cell("xg_shot"), XG),
                    "psxg": read(get_cell("psxg_shot"), XG),
                    "yards_out": read(get_cell("distance"), INT),
                    "body_part": get_cell("body_part"),
                    "outcome": get_cell("outcome"),
                    "method": (
                        "Free Kick"
                        if get_cell("notes") == "Free Kick"
                        else default_method
                    ),
                    "assister_name": (
                        get_cell("sca_1_player")
                        if "Pass" in (get_cell("sca_1_type") or "")
                        else None
                    ),
                }


class Match:
    """The lineups, table rows and rejected records parsed from one match report."""

    def __init__(self, page, fixture, member_ids):
        self.page_id = page["page_id"]
        self.id = page["match_id"]
        tree = page["tree"]
        clubs = {side: fixture[f"{side}_club"] for side in SIDES}
        self.rejects, self.lineup = set(), {}
        for side, lineup_id in zip(SIDES, "ab"):
            self._read_sheet(
                side,
                tree.one("div", "lineup", {"id": lineup_id}).all("tr"),
                clubs[side],
                member_ids,
            )
        self.rows = {
            "player_stat": self._players(tree),
            "goal": list(self._goals(tree, clubs)),
            "club_stat": [
                {"club": clubs[side], "goals_scored": goals, "possession": possession}
                for side, (goals, possession) in zip(SIDES, parse_scoreboard(tree))
            ],
        }

    def _reject(self, reason, side, name):
        if name:
            self.rejects.add((self.page_id, reason, side, name, self.id))

    def _read_sheet(self, side, rows, club, member_ids):
        headings = [row.one("th").text if row.one("th") else None for row in rows]
        for index, row in enumerate(rows):
            on_bench = "Bench" in headings[:index]
            has_sub_icon = row.one("div", "substitute_in") is not None
            if (
                headings[index] is None
                and row.one("a")
                and (has_sub_icon or not on_bench)
            ):
                name = row.one("a").text
                if (club, name) in member_ids:
                    flags = {
                        "started": not on_bench,
                        "subbed_in": on_bench,
                        "subbed_off": has_sub_icon and not on_bench,
                    }
                    self.lineup[side, name] = {
                        "member_id": member_ids[club, name],
                        **flags,
                    }
                else:
                    self._reject("unknown_member", side, name)

    def _players(self, tree):
        players = {key: dict(player) for key, player in self.lineup.items()}
        for family, table_no, _, row in parse_statistics(tree):
            cells = row.cells()
            key = SIDES[table_no > 1], cells.get("player")
            if key not in players:
                self._reject("unmatched_stat_row", *key)
                continue
            for names in (field.split("=") for field in FIELD_MAP[family].split()):
                players[key][names[-1]] = read(cells.get(names[0]), MEASURES[names[-1]])
        return list(players.values())

    def _goals(self, tree, clubs):
        for shot in (shot for shot in shots(tree) if shot["outcome"] == "Goal"):
            side = shot["side"]
            scorer, assister = (
                self.lineup.get((side, shot[role]), {})
                for role in ("player_name", "assister_name")
            )
            if not scorer:
                self._reject("unknown_scorer", side, shot["player_name"])
                continue
            if not assister:
                self._reject("unknown_assister", side, shot["assister_name"])
            yield {
                **shot,
                "scorer_id": scorer["member_id"],
                "assist_id": assister.get("member_id"),
                "club": clubs[side],
            }


class PageOracle:
    """Compute each job's expected output from the saved HTML pages in a league directory."""

    def __init__(self, folder):
        self.folder = folder
        self.fixtures = {
            row["match_id"]: row for row in read_input_rows(folder, "fixture")
        }
        members_by_id_desc = sorted(
            read_input_rows(folder, "club_member"), key=lambda row: -row["member_id"]
        )
        self.members = {
            (row["club"], row["name"]): row["member_id"]
            for row in members_by_id_desc
            if row["club"] is not None
        }
        self.pages = sorted(
            read_input_rows(folder, "saved_page"),
            key=lambda page: (page["fetched_at"], page["page_id"]),
        )
        for page in self.pages:
            page["tree"] = TreeBuilder(page["html"] or "").open[0]
            page["complete"] = is_page_complete(
                page["kind"], page["html"] or "", page["tree"]
            )
        self.reports = [page for page in self.pages if page["kind"] == "report"]

    def current(self, page_type, key="url"):
        latest_pages = {
            page[key]: page
            for page in self.pages
            if page["kind"] == page_type and page["complete"]
        }
        return {
            value: latest_pages[value] for value in sorted(latest_pages.keys() - {None})
        }

    def match(self, page):
        return Match(page, self.fixtures[page["match_id"]], self.members)

    @cached_property
    def matches(self):
        return [
            self.match(page)
            for match_id, page in self.current("report", "match_id").items()
            if match_id in self.fixtures
        ]

    def listed(self):
        for url, page in self.current("schedule").items():
            for row_no, row in enumerate(
                page["tree"].one("table", "stats_table").data_rows(), 1
            ):
                get_cell = row.cells().get
                links = [
                    a.attrs["href"]
                    for a in row.all("a")
                    if a.text == "Match Report" and "href" in a.attrs
                ]
                report_url = "https://stats.example" + links[0] if links else None
                yield url, row_no, report_url, read(get_cell("date"), DATE), get_cell(
                    "home_team"
                ), get_cell("away_team")

    def schedule_to_fixtures(self):
        return [(match_id, *row[3:]) for match_id, row in enumerate(self.listed(), 1)]

    def report_links(self):
        return [row[:3] for row in self.listed() if row[2]]

    def stadium_links(self):
        for url, page in self.current("standings").items():
            cells = (
                page["tree"]
                .one("tbody", "league-table__tbody")
                .all("td", "team", {"scope": "row"})
            )
            hrefs = [
                cell.one("a").attrs["href"]
                for cell in cells
                if cell.one("a") and "href" in cell.one("a").attrs
            ]
            for link_no, href in enumerate(hrefs, 1):
                yield url, link_no, "https://league.example" + href.replace(
                    "overview", "stadium"
                )

    def stadium_pages_to_venues(self):
        linked_urls = {link[2] for link in self.stadium_links()}
        for url, page in self.current("stadium").items():
            heading = page["tree"].one("span", "club-header__club-stadium").text + ","
            fields = {}
            for p in (
                page["tree"]
                .one("article", attrs={"data-ui-tab": "Stadium Information"})
                .all("p")
            ):
                label = p.one("strong").text if p.one("strong") else ""
                field = (
                    "year"
                    if label in ("Year Opened", "Year Opened:", "Built:")
                    else label
                )
                fields[field] = read(
                    "".join(
                        c for c in p.text.replace(label, "").strip() if c not in '",'
                    ),
                    INT,
                )
            if url in linked_urls:
                name, city = (part.strip() or None for part in heading.split(",")[:2])
                yield url, name, city, fields.get("Capacity:"), fields.get("year")

    def venue_changes(self):
        scraped_venues = {
            name: values
            for _, name, *values in reversed(list(self.stadium_pages_to_venues()))
            if name
        }
        existing_venues = {
            name: values
            for name, *values in (
                row.values() for row in read_input_rows(self.folder, "venue")
            )
        }
        club_stadiums = [
            club["stadium"] for club in read_input_rows(self.folder, "club")
        ]
        for name in scraped_venues.keys() | existing_venues.keys():
            scraped = scraped_venues.get(name)
            existing = existing_venues.get(name)
            status = (
                "new"
                if not existing
                else (
                    "absent"
                    if not scraped
                    else "same" if scraped == existing else "changed"
                )
            )
            yield name, status, existing and existing[1], scraped and scraped[
                1
            ], club_stadiums.count(name)

    def match_lineups(self):
        for match in self.matches:
            for side in SIDES:
                players = [
                    (name, *player.values())
                    for (player_side, name), player in match.lineup.items()
                    if player_side == side
                ]
                yield from (
                    (match.id, side, player_no, *player)
                    for player_no, player in enumerate(players, 1)
                )

    def stat_table_cells(self):
        for match_id, page in self.current("report", "match_id").items():
            for *row_key, row in parse_statistics(page["tree"]):
                player = row.cells("th").get("player")
                yield from (
                    (match_id, *row_key, name, player, text)
                    for name, text in row.cells("td").items()
                )

    def shot_events(self):
        for match_id, page in self.current("report", "match_id").items():
            yield from (
                (match_id, shot_no, *shot.values())
                for shot_no, shot in enumerate(shots(page["tree"]), 1)
            )

    def crawl_backlog(self):
        crawl_targets = {("report", link[2]) for link in self.report_links()} | {
            ("stadium", link[2]) for link in self.stadium_links()
        }
        for target in crawl_targets:
            fetches = [
                page for page in self.pages if (page["kind"], page["url"]) == target
            ]
            if not any(page["complete"] for page in fetches):
                yield *target, len({page["page_id"] for page in fetches}), (
                    fetches[-1]["fetched_at"] if fetches else None
                )

    def pages_to_standings(self):
        reports = self.current("report")
        margins_by_club = {}
        for url, report_url, home, away in {
            (row[0], row[2], *row[4:]) for row in self.listed()
        }:
            if report_url in reports and home and away and home != away:
                (home_goals, _), (away_goals, _) = parse_scoreboard(
                    reports[report_url]["tree"]
                )
                for club, sign in ((home, 1), (away, -1)):
                    margins_by_club.setdefault((url, club), []).append(
                        None
                        if None in (home_goals, away_goals)
                        else sign * (home_goals - away_goals)
                    )
        for key, margins in margins_by_club.items():
            valid_margins = [margin for margin in margins if margin is not None]
            wins = sum(margin > 0 for margin in valid_margins)
            draws = valid_margins.count(0)
            yield *key, len(margins), wins, draws, len(
                valid_margins
            ) - wins - draws, 3 * wins + draws, (
                sum(valid_margins) if valid_margins else None
            )

    @cache
    def held(self, table):
        return {row["match_id"] for row in read_input_rows(self.folder, table)}

    def next_id(self, table):
        return (
            max(
                (
                    row[TABLES[table].names[0]]
                    for row in read_input_rows(self.folder, table)
                ),
                default=0,
            )
            + 1
        )

    def appended(self, table):
        new_rows = [
            {**row, "match_id": m.id}
            for m in self.matches
            if m.id not in self.held(table)
            for row in m.rows[table]
        ]
        return [
            (n, *map(row.get, TABLES[table].names[1:]))
            for n, row in enumerate(new_rows, self.next_id(table))
        ]

    def ingest_player_stats(self):
        return self.appended("player_stat")

    def ingest_goals(self):
        return self.appended("goal")

    def ingest_club_stats(self):
        return self.appended("club_stat")

    def ingest_rejects(self):
        invalid_pages = [
            page
            for page in self.reports
            if not page["complete"] or page["match_id"] not in self.fixtures
        ]
        page_rejects = {
            (
                p["page_id"],
                "unknown_match" if p["complete"] else "incomplete_page",
                None,
                None,
                p["match_id"],
            )
            for p in invalid_pages
        }
        return page_rejects.union(*(match.rejects for match in self.matches))

    def match_report_ingest(self):
        latest_reports = self.current("report", "match_id")
        for match_id in (
            {page["match_id"] for page in self.reports} - {None} - latest_reports.keys()
        ):
            yield match_id, None, "bad_page", 0, 0, 0
        for match_id in latest_reports.keys() - self.fixtures.keys():
            yield match_id, latest_reports[match_id][
                "page_id"
            ], "unknown_match", 0, 0, 0
        for match in self.matches:
            loaded_flags = [match.id in self.held(table) for table in match.rows]
            insert_counts = [
                0 if is_loaded else len(rows)
                for is_loaded, rows in zip(loaded_flags, match.rows.values())
            ]
            yield match.id, match.page_id, (
                "skipped"
                if not any(insert_counts)
                else "resumed" if any(loaded_flags) else "loaded"
            ), *insert_counts

    def fixture_merge(self):
        existing_rows = [tuple(row.values()) for row in self.fixtures.values()]
        new_rows = sorted(
            {row[3:] for row in self.listed() if None not in row[3:]}
            - {row[1:] for row in existing_rows}
        )
        return [(*row, False) for row in existing_rows] + [
            (n, *row, True) for n, row in enumerate(new_rows, self.next_id("fixture"))
        ]

    def corrected_score_merge(self):
        updates = {}
        for match in self.matches:
            if len({row["club"] for row in match.rows["club_stat"]} - {None}) == 2:
                updates |= {
                    (match.id, club): values
                    for club, *values in (
                        row.values() for row in match.rows["club_stat"]
                    )
                }
        unmatched_updates = dict(updates)
        for row_id, match_id, club, *values in (
            row.values() for row in read_input_rows(self.folder, "club_stat")
        ):
            unmatched_updates.pop((match_id, club), None)
            new_values = updates.get((match_id, club), values)
            yield row_id, match_id, club, *new_values, (
                "unchanged" if new_values == values else "updated"
            )
        for row_id, (key, values) in enumerate(
            unmatched_updates.items(), self.next_id("club_stat")
        ):
            yield row_id, *key, *values, "inserted"

    def stream_match_ingest(self):
        reports_by_id_desc = sorted(self.reports, key=lambda page: -page["page_id"])
        first_reports = {
            page["match_id"]: page
            for page in reports_by_id_desc
            if page["complete"] and page["match_id"] in self.fixtures
        }
        for match in map(self.match, first_reports.values()):
            touches = sum(
                player.get("touches") or 0 for player in match.rows["player_stat"]
            )
            yield match.id, *map(len, match.rows.values()), touches, *(
                row["goals_scored"] for row in match.rows["club_stat"]
            )

    def stream_crawl_health(self):
        hourly_counts = {}
        for page in {page["page_id"]: page for page in self.pages}.values():
            counts = hourly_counts.setdefault(
                (
                    page["fetched_at"].replace(minute=0, second=0, microsecond=0),
                    page["kind"],
                ),
                [0, 0, 0],
            )
            counts[0 if page["html"] is None else 2 if page["complete"] else 1] += 1
        return [(*key, sum(counts), *counts) for key, counts in hourly_counts.items()]

    def unmatched_name_candidates(self):
        unmatched_names = {}
        for _, reason, side, name, match_id in self.ingest_rejects():
            if (
                reason == "unknown_member"
                and (club := self.fixtures[match_id][f"{side}_club"]) is not None
            ):
                unmatched_names.setdefault((club, name), set()).add(match_id)
        for (club, name), match_ids in unmatched_names.items():
            candidates = [
                (member_name, member_id)
                for (member_club, member_name), member_id in self.members.items()
                if member_club == club and member_name is not None
            ]
            distance, member_id = min(
                (
                    (edit_distance(fold(name), fold(member_name)), member_id)
                    for member_name, member_id in candidates
                ),
                default=(3, 0),
            )
            yield club, name, len(match_ids), *(
                (member_id, distance) if distance <= 2 else (None, None)
            )
