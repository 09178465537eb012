"""Split CSV files of any size on record boundaries, using multiple tasks per file.

Spark's text source gives each task the lines of a byte range. However, a quoted line break does not end a record, and
a task cannot know whether its range starts inside quotes. Each chunk of lines is therefore analyzed under both
assumptions (Ge, Li, Eilebrecht, Chandramouli and Kossmann, SIGMOD 2019). A window pass over the per-chunk statistics
resolves each chunk's actual quote state and record offset. Only records that span chunks are reassembled by a shuffle.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    get,
    last,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from touchline.functions.delimited import (
    has_closing_quote,
    count_records,
    has_unclosed_quote,
    split_chunk_records,
)
from touchline.workspace import materialize

_CHUNK_KEYS = ["path", "start", "part"]


def record_pieces(
    lines_df: DataFrame, files_df: DataFrame, split_bytes: int
) -> DataFrame:
    """Expand ``files_df`` to one row per split of about ``split_bytes``, adding ``records_before`` and ``content``.

    ``lines_df`` must come directly from a scan, with each ``line`` and the ``path`` and ``start`` of its byte range.
    Each split has the file's header and some of its records. Together they yield the same records as the whole file.
    """
    terminated_df = lines_df.select(
        "path", "start", concat("line", lit("\n")).cast("binary").alias("line")
    )
    packed_df = terminated_df.mapInArrow(
        partial(_pack_lines_into_chunks, split_bytes),
        "path string, start long, part long, text binary",
    )
    chunks_df = materialize(
        _add_quote_state_stats(packed_df.withColumn("text", col("text").cast("string")))
    )
    text_df = chunks_df.select(*_CHUNK_KEYS, "text")
    boundaries_df = materialize(_resolve_chunk_boundaries(chunks_df.drop("text")))

    # The header is almost always in a file's first byte range, so file statistics let the scan skip the others.
    header_boundaries_df = boundaries_df.filter("first = 0")
    header_text_df = text_df.filter(
        col("start") <= lit(header_boundaries_df.agg(F.max("start")).first()[0])
    )
    header = F.max(get(split_chunk_records(col("text")), 0)).alias("header")
    headers_df = (
        _reassemble_records(header_text_df, header_boundaries_df, ["path"])
        .filter("first = 0")
        .groupBy("path")
        .agg(header)
    )
    files_with_header_df = materialize(files_df.join(headers_df, "path"))

    splits_df = _reassemble_records(
        text_df,
        boundaries_df.join(files_with_header_df, "path"),
        files_with_header_df.columns,
    )
    content = when(col("first") == 0, col("text")).otherwise(
        concat("header", lit("\n"), "text")
    )
    return splits_df.select(
        *files_df.columns,
        expr("greatest(first - 1, 0) AS records_before"),
        content.alias("content"),
    )


def _pack_lines_into_chunks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate the lines of each byte range into chunks of about ``size`` bytes, without a shuffle."""
    for chunk_key, runs in groupby(_iter_line_runs(size, batches), itemgetter(0)):
        values = *chunk_key, b"".join(text for _, text in runs)
        yield pa.record_batch([[value] for value in values], [*_CHUNK_KEYS, "text"])


def _iter_line_runs(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[tuple, bytes]]:
    bytes_read = 0
    for batch in batches:
        paths = batch["path"]
        starts = batch["start"].to_numpy()
        lines = batch["line"]
        end_offsets = bytes_read + np.cumsum(
            pc.binary_length(lines).to_numpy(), dtype=np.int64
        )
        parts = end_offsets // size
        bytes_read = end_offsets[-1]
        key_changed = (
            np.asarray(pc.not_equal(paths[1:], paths[:-1]))
            | (np.diff(starts) != 0)
            | (np.diff(parts) != 0)
        )
        run_offsets = [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        run_texts = pc.binary_join(
            pa.ListArray.from_arrays(run_offsets, lines), pa.scalar(b"", lines.type)
        )
        for (run_start, _), text in zip(pairwise(run_offsets), run_texts):
            yield (
                paths[run_start].as_py(),
                int(starts[run_start]),
                int(parts[run_start]),
            ), text.as_py()


def _add_quote_state_stats(chunks_df: DataFrame) -> DataFrame:
    """Add stats for a chunk starting ``outside`` or ``inside`` quotes, and whether it ``closes`` an open quote.

    Each stats struct has ``open``, whether the chunk ends inside quotes, and the number of records the chunk overlaps:
    ``going_on`` if that quote is closed in a later chunk, and ``records`` otherwise.
    """
    text = col("text")
    closes_quote = col("closes")

    def count_chunk_records(starts_quoted: bool, ends_quoted: bool) -> Column:
        return count_records(_balance_quotes(lit(starts_quoted), lit(ends_quoted)))

    def build_stats(
        is_open: Column, count_if_continued: Column, record_count: Column
    ) -> Column:
        return struct(
            is_open.alias("open"),
            when(is_open, count_if_continued).alias("going_on"),
            record_count.alias("records"),
        )

    outside_stats = build_stats(
        has_unclosed_quote(text),
        count_chunk_records(False, True),
        count_chunk_records(False, False),
    )
    inside_stats = build_stats(
        has_unclosed_quote(concat(lit('"'), text)),
        count_chunk_records(True, True),
        count_chunk_records(True, False),
    )
    inside_stats = when(closes_quote, inside_stats).otherwise(
        build_stats(lit(True), lit(1), lit(1))
    )
    return chunks_df.withColumn("closes", has_closing_quote(text)).withColumns(
        {"outside": outside_stats, "inside": inside_stats}
    )


def _resolve_chunk_boundaries(stats_df: DataFrame) -> DataFrame:
    """Resolve whether each chunk starts (``continued``) or ends (``goes_on``) mid-record, and its ``first`` record index.

    The header has index 0. A chunk either resets the quote state (it ends the same under both assumptions), preserves
    it, or flips it. Each state therefore follows from the last reset and the number of flips since. A quote that is
    never closed is treated as a literal. The window holds only a few numbers per chunk, a millionth of the file's size.
    """
    forward_window = Window.partitionBy("path").orderBy("start", "part")
    preceding_window = forward_window.rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = Window.partitionBy("path").orderBy(desc("start"), desc("part"))
    following_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)

    df = stats_df.withColumn(
        "flipped",
        count_if(expr("outside.open > inside.open")).over(preceding_window) % 2 == 1,
    )
    last_reset_state = last(
        expr("if(outside.open = inside.open, outside.open <> flipped, NULL)"), True
    ).over(preceding_window)
    starts_quoted = last_reset_state.eqNullSafe(True) != col("flipped")
    df = df.withColumns(
        {
            "quoted": starts_quoted,
            "closed_later": F.max("closes").over(following_window).eqNullSafe(True),
        }
    )
    df = df.selectExpr(
        *_CHUNK_KEYS,
        "quoted AND (closes OR closed_later) AS continued",
        "if(continued, inside, outside) AS reading",
        "reading.open AND closed_later AS goes_on",
        "if(goes_on, reading.going_on, reading.records) AS records",
    )
    records_started = zeroifnull(
        F.sum(expr("records - int(continued)")).over(preceding_window)
    )
    return df.withColumn("first", records_started - col("continued").cast("int")).drop(
        "reading"
    )


def _reassemble_records(
    text_df: DataFrame, boundaries_df: DataFrame, file_columns: list[str]
) -> DataFrame:
    """Return blocks of complete records with their ``first`` index: one per chunk and one per record spanning chunks."""
    records = split_chunk_records(_balance_quotes(col("continued"), col("goes_on")))
    head_count = expr("int(continued)")
    tail_count = expr("int(goes_on)")
    has_fragment = expr("continued OR goes_on")
    complete_count = col("records") - head_count - tail_count
    complete_text = when(
        has_fragment, array_join(F.slice(records, head_count + 1, complete_count), "\n")
    ).otherwise(col("text"))
    complete_df = text_df.join(
        boundaries_df.filter(~has_fragment | (complete_count > 0)), _CHUNK_KEYS
    )
    complete_df = complete_df.select(
        *file_columns,
        (col("first") + head_count).alias("first"),
        complete_text.alias("text"),
    )

    fragment_index_expr = "explode(array_compact(array_distinct(array(if(continued, 0, NULL), if(goes_on, records - 1, NULL)))))"
    fragments_df = text_df.join(
        boundaries_df.filter(has_fragment).selectExpr(
            "*", f"{fragment_index_expr} AS place"
        ),
        _CHUNK_KEYS,
    )
    fragments_df = fragments_df.withColumn("text", records[col("place")]).selectExpr(
        *file_columns,
        "first + place AS first",
        "int(continued AND place = 0) AS opened",
        "length(text) - opened - int(goes_on AND place = records - 1) AS size",
        "struct(start, part, substr(text, 1 + opened, size) AS text) AS end",
    )
    merged_text = array_join(sort_array(collect_list("end"))["text"], "").alias("text")
    return complete_df.unionByName(
        fragments_df.groupBy(*file_columns, "first").agg(merged_text)
    )


def _balance_quotes(starts_quoted: Column, ends_quoted: Column) -> Column:
    """Pad a chunk's text with quotes so that partial records at either end parse as complete records."""
    prefix, suffix = (
        when(is_quoted, '"').otherwise("") for is_quoted in (starts_quoted, ends_quoted)
    )
    return concat(prefix, "text", suffix)
