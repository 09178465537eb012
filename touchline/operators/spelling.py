"""Fuzzy join on edit distance without an all-pairs comparison.

If a string is split into ``max_edits + 1`` segments, at least one is unchanged by ``max_edits`` edits and stays
close to its original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Segments serve as equi-join keys,
so only strings that share a segment are compared, and no match is missed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    length,
    levenshtein,
    lit,
    substr,
)


def find_fuzzy_matches(
    queries: DataFrame, reference: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Match ``queries.text`` to ``reference.spelling`` per key within ``max_edits``, adding the edit ``distance``.

    Both inputs must be unique on the keys and the string. Their other columns are preserved.
    """
    num_segments = max_edits + 1
    # Some unchanged segment has no more edits than segments on either side of it, which bounds its shift.
    probes = [
        f"struct({length_diff} AS growth, {segment_index} AS piece, {shift} AS shift)"
        for length_diff in range(-max_edits, num_segments)
        for segment_index in range(num_segments)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]
    reference_segments = reference.withColumns(
        {"piece": explode(lit(list(range(num_segments)))), "length": length("spelling")}
    )
    reference_segments = reference_segments.withColumn(
        "part", _extract_segment("spelling", num_segments, lit(0))
    )
    query_segments = queries.selectExpr("*", f"inline(array({', '.join(probes)}))")
    query_segments = query_segments.withColumn("length", length("text") - col("growth"))
    query_segments = query_segments.withColumn(
        "part", _extract_segment("text", num_segments, col("shift"))
    )
    return (
        query_segments.join(reference_segments, [*keys, "length", "piece", "part"])
        .withColumn("distance", levenshtein("text", "spelling", max_edits))
        .filter(col("distance") >= 0)
        .drop("length", "piece", "part", "growth", "shift")
        .distinct()
    )


def _extract_segment(text_col: str, num_segments: int, shift: Column) -> Column:
    """Extract segment number ``piece`` from ``text_col``, using the bounds for a string of ``length`` plus ``shift``."""
    start = expr(f"int(piece * length div {num_segments})")
    end = expr(f"int((piece + 1) * length div {num_segments})")
    return substr(text_col, greatest(start + shift, lit(0)) + 1, end - start)
