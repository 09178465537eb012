"""Group WARC records into captures: a response plus the request and metadata records of the same transaction.

``WARC-Concurrent-To`` links can point in either direction, be transitive, or cross files, so records are joined by id
rather than by position.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    min_by,
    row_number,
    struct,
    to_json,
    when,
)

from touchline.llm.frames import salted_join
from touchline.operators.combine import union_all
from touchline.operators.salting import build_skew_join_lookup
from touchline.workspace import materialize

MAIN_RECORD_TYPES = ("response", "revisit", "resource")
COMPANION_RECORD_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame, nested_records: int = 1000) -> DataFrame:
    """Return only the captures from :func:`assemble_captures_with_members`."""
    return assemble_captures_with_members(records, nested_records)[0]


def assemble_captures_with_members(
    records: DataFrame, nested_records: int = 1000
) -> tuple[DataFrame, DataFrame]:
    """Return one row per capture, and a table mapping each request and metadata ``record`` to its ``capture_id``.

    A capture has a ``capture_id``, the ``response``, arrays of ``requests`` and ``metadata``, and ``n_members``, the
    total number of request and metadata records. The arrays are limited to the first ``nested_records`` members,
    requests first and then by id; the second table contains all of them. Records are nested with all their columns,
    so drop the payloads first if they are not needed.

    A request or metadata record is assigned to the response, revisit or resource reachable in the fewest links, with
    ties broken by the smallest id. If none is reachable, it becomes a capture without a response. Records of other
    types or without an id are ignored. Duplicate responses produce duplicate rows; other records are deduplicated.
    Empty input returns no rows.
    """
    records = materialize(
        records.filter(
            col("record_type").isin(*MAIN_RECORD_TYPES, *COMPANION_RECORD_TYPES)
        )
    )
    record_structs = records.filter("record_id IS NOT NULL").select(
        "record_id", struct("*").alias("record")
    )
    is_main = col("record.record_type").isin(*MAIN_RECORD_TYPES)
    main_records = record_structs.filter(is_main).toDF("capture_id", "response")

    assignments = _resolve_capture_members(
        record_structs,
        main_records.select(col("capture_id").alias("record_id"), "capture_id"),
    )
    oversized_captures = build_skew_join_lookup(
        assignments, ["capture_id"], count("*").alias("crowd")
    ).filter(col("crowd") > nested_records)
    canonical_record = min_by("record", to_json("record")).alias("record")
    companions = (
        record_structs.filter(~is_main)
        .groupBy("record_id")
        .agg(canonical_record)
        .join(assignments, "record_id", "left")
    )
    members = companions.selectExpr(
        "coalesce(capture_id, record_id) AS capture_id", "record"
    )

    # Spark applies this window limit within each task before the shuffle.
    member_window = Window.partitionBy("capture_id").orderBy(
        desc("record.record_type"), "record.record_id"
    )
    capped_members = members.withColumn(
        "place", row_number().over(member_window)
    ).filter(col("place") <= nested_records)
    member_arrays = _collect_records_of_type("request").alias(
        "requests"
    ), _collect_records_of_type("metadata").alias("metadata")
    grouped_members = capped_members.groupBy("capture_id").agg(*member_arrays)
    captures = main_records.join(grouped_members, "capture_id", "full").join(
        oversized_captures, "capture_id", "left"
    )
    captures = captures.withColumns(
        {name: coalesce(name, array()) for name in ("requests", "metadata")}
    )
    member_count = expr("coalesce(crowd, size(requests) + size(metadata))")
    return captures.withColumn("n_members", member_count).drop("crowd"), members


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``: the ``response`` and ``metadata`` of the capture a revisit refers to, or null if not found."""
    original_id = when(
        col("response.record_type") == "revisit", col("response.refers_to")
    )
    captures = materialize(
        captures.drop("original").withColumn("revisited", original_id)
    )
    revisits = captures.filter("revisited IS NOT NULL")
    others = captures.filter("revisited IS NULL")
    targets = captures.selectExpr(
        "capture_id AS revisited", "struct(response, metadata) AS original"
    )
    referenced = targets.join(
        revisits.select("revisited").distinct(), "revisited", "left_semi"
    )
    originals = referenced.groupBy("revisited").agg(first("original").alias("original"))
    resolved = salted_join(revisits, originals, "revisited", "capture_id", "left")
    return union_all([others, resolved]).drop("revisited")


def _collect_records_of_type(record_type: str) -> Column:
    """Return an aggregate that collects a group's records of the given type, sorted by id."""
    records = collect_list(
        when(col("record.record_type") == record_type, col("record"))
    )
    return array_sort(
        records, lambda a, b: when(a["record_id"] < b["record_id"], -1).otherwise(1)
    )


def _resolve_capture_members(
    record_structs: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Assign a ``capture_id`` to each reachable ``record_id`` by breadth-first search from the main records."""
    directed_edges = record_structs.select(
        "record_id", explode("record.concurrent_to").alias("other")
    )
    edges = directed_edges.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (record_id, other)"
    )
    levels = [frontier.limit(0)]
    while not (
        edges := materialize(edges.join(frontier, "record_id", "left_anti"))
    ).isEmpty():
        candidates = edges.join(
            frontier.withColumnRenamed("record_id", "other"), "other"
        )
        frontier = materialize(
            candidates.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
        )
        if frontier.isEmpty():
            break
        levels.append(frontier)
    return union_all(levels)
