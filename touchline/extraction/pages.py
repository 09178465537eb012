"""Single-pass page parsing and deduplication of repeated fetches.

Pages are parsed in the task that scans them. Only the extracted sections, a small fraction of the HTML,
are shuffled to select the latest fetch.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.extraction.layouts import REQUIRED_ELEMENTS, PageSection
from touchline.extraction.markup import Element
from touchline.operators.latest import latest_per_key


def parse_pages(pages_df: DataFrame, *sections: PageSection) -> DataFrame:
    """Replace ``html`` with a ``complete`` flag and one column per section. Supports streaming DataFrames.

    A page is complete if it has its closing tag and every element required for its kind. Failed fetches,
    error pages and truncated pages are flagged as incomplete and never fail the job. A section column is
    null for incomplete pages and for pages of another kind.
    """
    parsed_schema = StructType.fromDDL(
        ", ".join(
            ["complete boolean", *(f"{s.column} {s.data_type}" for s in sections)]
        )
    )
    arrow_fields = to_arrow_schema(parsed_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _read(kind.as_py(), html.as_py(), sections)
                for kind, html in zip(batch["kind"], batch["html"])
            ]
            batch = batch.drop_columns("html")
            for index, field in enumerate(arrow_fields):
                batch = batch.append_column(
                    field, pa.array([row[index] for row in rows], field.type)
                )
            yield batch

    sanitized_df = pages_df.withColumn(
        "html", when(col("html").contains("</html>"), make_valid_utf8("html"))
    )
    return sanitized_df.mapInArrow(
        parse_batches, StructType([*pages_df.drop("html").schema, *parsed_schema])
    )


def parse_sections(pages_df: DataFrame, *sections: PageSection) -> DataFrame:
    """Apply :func:`parse_pages` to only the page kinds that contain the given sections."""
    return parse_pages(
        pages_df.where(col("kind").isin(sorted({s.kind for s in sections}))), *sections
    )


def get_latest_pages(parsed_df: DataFrame, kind: str, key: str = "url") -> DataFrame:
    """Return the latest complete page of this kind per non-null ``key``, by ``fetched_at`` and then ``page_id``."""
    valid_df = parsed_df.where(
        (col("kind") == kind) & col("complete") & col(key).isNotNull()
    )
    return latest_per_key(valid_df, [key], ["fetched_at", "page_id"])


def _read(kind: str, html: str | None, sections: Sequence[PageSection]) -> list:
    page = Element.of_page(html or "")
    is_complete = html is not None and all(
        selector(page) for selector in REQUIRED_ELEMENTS.get(kind, ())
    )
    return [
        is_complete,
        *(
            section.read(page) if is_complete and section.kind == kind else None
            for section in sections
        ),
    ]
