"""Column expressions for football rules and conventions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    get,
    lit,
    split,
    substring_index,
    timestamp_diff,
    when,
)

POINTS_FOR_WIN = 3
POINTS_FOR_DRAW = 1
HALF_MINUTES = 45
MATCH_MINUTES = 90
PENALTY_BOX_YARDS = 18
SEASON_START = "2023-08-11"

_CLOCK_PATTERN = r"\A *\d{1,3}(\+\d{1,3})? *\z"


def season(date: Column) -> Column:
    """Return the season of a date. Seasons run from July to June and are identified by their start year."""
    return F.year(add_months(date, -6))


def season_start(year: int | None) -> str:
    """Return a season's reference date for ages: 11 August of ``year``, or ``SEASON_START`` if it is None."""
    return SEASON_START if year is None else f"{year:04d}-08-11"


def age(date_of_birth: Column, as_of_date: Column) -> Column:
    """Return the age in completed years as of a date."""
    years = timestamp_diff(
        "YEAR", date_of_birth.cast("timestamp_ntz"), as_of_date.cast("timestamp_ntz")
    )
    return years.cast("int")


def points(goals_for: Column, goals_against: Column) -> Column:
    """Return the league points awarded for a result."""
    return (
        when(goals_for > goals_against, POINTS_FOR_WIN)
        .when(goals_for == goals_against, POINTS_FOR_DRAW)
        .otherwise(0)
    )


def per_90(total: Column, minutes: Column) -> Column:
    """Convert a total to a rate per 90 minutes, treating a null total as 0."""
    return coalesce(total.cast("double"), lit(0.0)) * MATCH_MINUTES / minutes


def clock_minute(clock: Column) -> Column:
    """Parse a match clock into a minute including added time, e.g. 47 for "45+2". Malformed input yields null."""
    return _clock_part(clock, 0) + coalesce(_clock_part(clock, 1), lit(0))


def clock_half(clock: Column) -> Column:
    """Return the half for a match clock, ignoring added time: 1 for "45+2", but 2 for "47"."""
    return half_from_minute(_clock_part(clock, 0))


def half_from_minute(base_minute: Column) -> Column:
    """Return the half for a minute that excludes added time."""
    return when(base_minute <= HALF_MINUTES, 1).when(base_minute > HALF_MINUTES, 2)


def shooter_name(player_text: Column) -> Column:
    """Return the shooter's name without a suffix such as " (pen)"."""
    return substring_index(player_text, " (", 1)


def shot_method(player_text: Column, notes: Column) -> Column:
    """Classify a shot. Reports mark free kicks in the notes and penalties after the player's name."""
    return (
        when(notes == "Free Kick", "Free Kick")
        .when(player_text.contains("(pen)"), "Penalty")
        .otherwise("Open Play")
    )


def assister_name(creator: Column, action: Column) -> Column:
    """Return the player who made the last action before a shot if it was a pass, otherwise null."""
    return when(action.contains("Pass") & (creator != ""), creator)


def _clock_part(clock: Column, index: int) -> Column:
    return when(
        clock.rlike(_CLOCK_PATTERN), get(split(clock, r"\+"), index).cast("int")
    )
