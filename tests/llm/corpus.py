"""Helpers for building small test corpora. All texts, people and credentials in these tests are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from touchline.operators.combine import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka ri to mu sen la po ni ba ru ko ta".split(),
    "bb": "sch ung ei ber keit ach zu lich pf gew".split(),
    "cc": "да не ко сто при вер жи лю мы ще".split(),
}

# Names that collide with the operators' output or intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = """row key size group score spans bits kept rate copies copy weight count distance rejected masked shape
    site chains codes hash place words _salt odd.name vector node digest part mask whitened x""".split()


def generate_text(num_words: int, seed: object, lang: str = "aa") -> str:
    """Generate deterministic random text that shares no word shingles with text from other seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given zero-based positions with placeholders."""
    return " ".join(
        f"changed{index}" if index in positions else word
        for index, word in enumerate(text.split())
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    padded_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return create_small_dataframe(spark, padded_rows, DOCUMENT_SCHEMA)


def make_embeddings_df(
    spark: SparkSession, rows, element_type: str = "float"
) -> DataFrame:
    """Create an embeddings DataFrame from (vec_id, embedding) tuples, optionally followed by label."""
    padded_rows = [
        (vec_id, None if vector is None else list(vector), *(label or [0]))
        for vec_id, vector, *label in rows
    ]
    return create_small_dataframe(
        spark, padded_rows, f"vec_id long, embedding array<{element_type}>, label int"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def with_invalid_utf8(df: DataFrame, column: str = "text") -> DataFrame:
    """Prefix each value in the column with an invalid UTF-8 byte and a space."""
    return df.withColumn(
        column, concat(lit(b"\xff "), col(column).cast("binary")).cast("string")
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with nulls in every column, empty, blank and very long texts, a duplicate row and a reused ID."""
    return [
        (first_id, None, "aa", "web"),
        (first_id + 1, "", None, None),
        (first_id + 2, " \t\n\x0b\x0c\r", "aa", None),
        (first_id + 3, generate_text(60_000, "long"), None, "web"),
        (first_id + 4, generate_text(70, "twice"), "aa", "web"),
        (first_id + 4, generate_text(70, "twice"), "aa", "web"),
        (first_id + 5, generate_text(70, "one text"), "aa", "web"),
        (first_id + 5, "ÄB 😀 Cd\x00 e", "aa", "web"),
        (None, generate_text(70, "no id"), "aa", "web"),
        (None, None, None, None),
    ]


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
