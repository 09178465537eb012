"""Name normalization for matching regardless of accents, case and whitespace."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lower, regexp_replace, trim

from touchline.schemas import TEXT


def normalize_name(name: Column) -> Column:
    """Strip accents from a name, lowercase it, and trim and collapse its whitespace."""
    unaccented = regexp_replace(arrow_udf(_decompose_unicode, TEXT)(name), r"\p{M}", "")
    return trim(regexp_replace(lower(unaccented), r"(?U)\s+", " "))


def _decompose_unicode(text: pa.Array) -> pa.Array:
    """Apply NFD decomposition to a batch with Arrow, since Spark has no built-in Unicode normalization."""
    return pc.utf8_normalize(text, "NFD")
