"""Find pairs of members that frequently co-occur in a team, avoiding a quadratic blow-up on large teams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, row_number, sort_array

from touchline.operators.salting import build_skew_join_lookup
from touchline.workspace import materialize

# Teams up to this size have all their pairs enumerated, which takes a bounded amount of work per row.
MAX_SMALL_TEAM_SIZE = 24

PAIR_COLUMNS = ["member_a", "member_b"]


def frequent_pairs(
    memberships: DataFrame,
    value_cols: Sequence[str],
    min_teams: int,
    max_small_team_size: int = MAX_SMALL_TEAM_SIZE,
) -> DataFrame:
    """Return the pairs that share at least ``min_teams`` teams, with the count as ``teams`` and summed ``value_cols``.

    ``memberships`` has one row per ``team`` and ``member``, with the team's values. The result is exact.
    A frequent pair either co-occurs in a small team or shares ``min_teams`` large teams.
    Large teams are therefore only probed for those candidates, and a single huge team generates no pairs by itself.
    """
    df = materialize(memberships)
    large_teams = materialize(
        build_skew_join_lookup(df, ["team"], count("*").alias("size")).filter(
            col("size") > max_small_team_size
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("teams", *value_cols)]
    pairs = (
        df.join(large_teams, "team", "left_anti")
        .groupBy("team", *value_cols)
        .agg(sort_array(collect_list("member")).alias("members"))
        .selectExpr("*", "posexplode(members) AS (place, member_b)")
        .selectExpr("*", "explode(slice(members, 1, place)) AS member_a", "1 AS teams")
        .groupBy(*PAIR_COLUMNS)
        .agg(*sum_exprs)
    )
    if not large_teams.isEmpty():
        large_team_pairs = _match_pairs_in_large_teams(
            df.join(large_teams, "team"), pairs, min_teams
        )
        pairs = (
            pairs.unionByName(
                large_team_pairs.selectExpr(*PAIR_COLUMNS, "1 AS teams", *value_cols)
            )
            .groupBy(*PAIR_COLUMNS)
            .agg(*sum_exprs)
        )
    return pairs.filter(col("teams") >= min_teams)


def find_large_team_candidates(memberships: DataFrame, min_teams: int) -> DataFrame:
    """Return a superset of the pairs that share ``min_teams`` teams, possibly with duplicates. Requires team ``size``.

    Prefix filtering drops each member's ``min_teams - 1`` largest teams. All teams are ranked in one global order,
    so the smallest team that a frequent pair shares is never dropped for either member.
    """
    size_rank = row_number().over(
        Window.partitionBy("member").orderBy(desc("size"), "team")
    )
    largest_teams = memberships.withColumn("place", size_rank).filter(
        col("place") < min_teams
    )
    remaining_teams = memberships.join(largest_teams, ["member", "team"], "left_anti")
    left, right = (
        remaining_teams.selectExpr("team", f"member AS {name}") for name in PAIR_COLUMNS
    )
    return left.join(right, "team").filter("member_a < member_b").select(*PAIR_COLUMNS)


def _match_pairs_in_large_teams(
    memberships: DataFrame, known_pairs: DataFrame, min_teams: int
) -> DataFrame:
    """Return one row per candidate pair and large team that contains both members."""
    candidates = known_pairs.select(*PAIR_COLUMNS).union(
        find_large_team_candidates(memberships, min_teams)
    )
    with_member_a_teams = candidates.distinct().join(
        memberships.withColumnRenamed("member", "member_a"), "member_a"
    )
    return with_member_a_teams.join(
        memberships.selectExpr("team", "member AS member_b"),
        ["team", "member_b"],
        "left_semi",
    )
