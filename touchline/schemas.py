"""Schemas and constraints for the ten stored tables, and schemas for the two raw inputs."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
FLAG = BooleanType()
XG = DecimalType(4, 2)
PERCENT = DecimalType(5, 2)
MONEY = DecimalType(10, 2)
TOTAL = DecimalType(24, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Measures recorded per player and match, in stored column order. The last four apply only to goalkeepers.
# The misspelling "aeriel" is kept for compatibility with existing databases and delivered files.
_MEASURE_NAMES = """
    minutes goals assists pens_made pens_attempted shots_attempted shots_on_target yellow_cards red_cards
    touches tackles interceptions blocks xg xa passes_attempted passes_completed dribbles_attempted
    dribbles_completed crosses throw_ins corner_kicks shots_blocked passes_blocked clearances
    fouls_committed fouls_drawn offsides pens_won pens_conceded own_goals shot_creating_actions
    goal_creating_actions recoveries aeriel_duels_won aeriel_duels_lost
    sot_against goals_against saves psxg_against
""".split()
MEASURES = {
    name: XG if name in ("xg", "xa", "psxg_against") else INT for name in _MEASURE_NAMES
}

# Stored table schemas, with parent tables before their children. The first column of each is its primary key.
TABLES = {
    "venue": build_schema(name=TEXT, city=TEXT, capacity=INT, year_opened=INT),
    "club": build_schema(name=TEXT, founding_year=INT, stadium=TEXT),
    "club_member": build_schema(
        member_id=ID,
        name=TEXT,
        date_of_birth=DATE,
        nationality=TEXT,
        club=TEXT,
        height=DecimalType(3, 2),
    ),
    "player": build_schema(
        member_id=ID, position=TEXT, shirt_number=INT, market_value_euros=MONEY
    ),
    "manager": build_schema(member_id=ID, titles=INT, years_of_service=INT),
    "contract": build_schema(
        member_id=ID, start_date=DATE, weekly_wage_pounds=MONEY, end_date=DATE
    ),
    "fixture": build_schema(match_id=ID, date=DATE, home_club=TEXT, away_club=TEXT),
    "club_stat": build_schema(
        club_stat_id=ID, match_id=ID, club=TEXT, goals_scored=INT, possession=PERCENT
    ),
    "goal": build_schema(
        goal_id=ID,
        minute=INT,
        half=INT,
        xg=XG,
        psxg=XG,
        yards_out=INT,
        body_part=TEXT,
        method=TEXT,
        match_id=ID,
        scorer_id=ID,
        assist_id=ID,
        club=TEXT,
    ),
    "player_stat": build_schema(
        stat_id=ID,
        match_id=ID,
        member_id=ID,
        **MEASURES,
        subbed_in=FLAG,
        subbed_off=FLAG,
        started=FLAG
    ),
}

FACT_TABLES = ("player_stat", "goal", "club_stat")

# One row per web page fetch; html is null if the fetch failed.
SAVED_PAGE_SCHEMA = build_schema(
    page_id=ID, kind=TEXT, url=TEXT, match_id=ID, fetched_at=TimestampType(), html=TEXT
)

# One row per delivered CSV file. Files with the same league and delivery number form a snapshot of the ten tables.
CSV_FILE_SCHEMA = build_schema(
    file_id=ID,
    league=TEXT,
    delivery=INT,
    table_name=TEXT,
    arrived_at=TimestampType(),
    content=TEXT,
)

# A whole file, or a split of a large one: the header plus a range of records. A null records_before is treated as 0.
CSV_SPLIT_SCHEMA = StructType([*CSV_FILE_SCHEMA, StructField("records_before", COUNT)])


def primary_key(table: str) -> str:
    """Return the name of a stored table's primary key column."""
    return TABLES[table].names[0]


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must reference a primary key in the parent table."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("club", "stadium", "venue"),
    ForeignKey("club_member", "club", "club"),
    ForeignKey("player", "member_id", "club_member"),
    ForeignKey("manager", "member_id", "club_member"),
    ForeignKey("contract", "member_id", "club_member"),
    ForeignKey("fixture", "home_club", "club"),
    ForeignKey("fixture", "away_club", "club"),
    ForeignKey("club_stat", "match_id", "fixture"),
    ForeignKey("club_stat", "club", "club"),
    ForeignKey("goal", "match_id", "fixture"),
    ForeignKey("goal", "scorer_id", "club_member"),
    ForeignKey("goal", "assist_id", "club_member"),
    ForeignKey("goal", "club", "club"),
    ForeignKey("player_stat", "match_id", "fixture"),
    ForeignKey("player_stat", "member_id", "club_member"),
)


def get_foreign_keys(table: str) -> list[ForeignKey]:
    """Return the foreign keys from ``table`` to its parent tables."""
    return [key for key in FOREIGN_KEYS if key.table == table]


# Columns that should uniquely identify a row, in addition to its primary key.
NATURAL_KEYS = {
    "club": ("stadium",),
    "club_stat": ("match_id", "club"),
    "player_stat": ("match_id", "member_id"),
}

# Deduplication keys: rows with equal values in these columns describe the same match or goal.
FIXTURE_DEDUP_KEYS = ["date", "home_club", "away_club"]
GOAL_DEDUP_KEYS = ["match_id", "club", "scorer_id", "minute", "half"]

POSITIONS = ("Goalkeeper", "Defender", "Midfielder", "Forward")
BODY_PARTS = ("Left Foot", "Right Foot", "Head", "Other")
METHODS = ("Open Play", "Penalty", "Free Kick")

# Allowed values, and defaults applied when a file omits a column, keyed by column name.
ALLOWED_VALUES = {"body_part": BODY_PARTS, "method": METHODS}
COLUMN_DEFAULTS = {"body_part": "Other"}


def get_max_text_length(column: str) -> int:
    """Return the maximum length, in characters, of a delivered text value in ``column``."""
    return 50 if column in ("nationality", "position") else 100
