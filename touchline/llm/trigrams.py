"""A trigram inverted index, with Boolean trigram queries derived from regular expressions (based on Cox, 2012).

The index stores every three consecutive UTF-8 bytes of the lowercased text, so it serves patterns in either case.
"""

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    explode,
    lit,
    lower,
    substring,
    when,
)

from touchline.llm.frames import document_key

# Texts are indexed in overlapping chunks, so that no row holds an array as long as the text.
PIECE_BYTES = 4096
MAX_EXACT_STRINGS = 32

# Tokenizes the subset of Java regex syntax from which a query can be derived safely.
_TOKEN_RE = re.compile(
    r"""
      (?P<empty>   [$^] | \\[AbBGzZ] | \(\?[dims-]*\) )
    | (?P<look>    \(\?<?[=!] )
    | (?P<group>   \( (?: \?> | \?<[A-Za-z0-9]+> | \?[dims-]*: | (?!\?) ) )
    | (?P<close>   \) )
    | (?P<bar>     \| )
    | (?P<repeat>  (?: [?*+] | \{[0-9]+(?:,[0-9]*)?\} ) [?+]? )
    | (?P<listed>  \[ -? [^]\[\\&^-]+ -? \] )
    | (?P<any>     \. | \\[dDhHsSvVwWfnrt] | \[ \^?+ (?: [^]\[\\] | \\[dDhHsSvVwWfnrt\W] )+ \] )
    | (?P<literal> \\\W | [^]\[\\({}] )
    | (?P<unknown> . )
    """,
    re.VERBOSE | re.DOTALL,
)


class Query(NamedTuple):
    """An AND of ``parts`` if ``every`` is true, otherwise an OR. Each part is a trigram or a nested query."""

    every: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return {
            gram
            for part in self.parts
            for gram in ({part} if isinstance(part, str) else part.trigrams())
        }

    def holds(self, trigrams: Column) -> Column:
        """Return a predicate that checks whether an array of trigrams satisfies the query."""
        conditions = (
            array_contains(trigrams, p) if isinstance(p, str) else p.holds(trigrams)
            for p in self.parts
        )
        return reduce(and_ if self.every else or_, conditions, lit(self.every))


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every text matching ``pattern`` satisfies, or ``MATCH_ALL`` if no trigram is required.

    ``pattern`` uses Java regex syntax. Unsupported constructs, such as backreferences, properties, nested classes and
    Unicode case folding, fall back to ``MATCH_ALL``, which is always safe.
    """
    branches, group_stack = [[]], []
    for token in _TOKEN_RE.finditer(pattern):
        match kind := token.lastgroup:
            case "empty":
                branches[-1].append({""})
            case "literal" | "listed":
                characters = token[0][-1] if kind == "literal" else token[0][1:-1]
                branches[-1].append(
                    set(characters.lower()) if characters.isascii() else MATCH_ALL
                )
            case "any":
                branches[-1].append(MATCH_ALL)
            case "repeat" if branches[-1]:
                branches[-1].append(_analyze_repetition(branches[-1].pop(), token[0]))
            case "bar":
                branches.append([])
            case "group" | "look":
                group_stack.append((kind, branches))
                branches = [[]]
            case "close" if group_stack:
                group_result = _analyze_alternation(
                    list(map(_analyze_concatenation, branches))
                )
                group_kind, branches = group_stack.pop()
                branches[-1].append(group_result if group_kind == "group" else {""})
            case _:
                return MATCH_ALL
    return (
        MATCH_ALL
        if group_stack
        else _to_query(
            _analyze_alternation(list(map(_analyze_concatenation, branches)))
        )
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Build the postings table, with one row per distinct ``trigram`` and document ``key``.

    To serve repeated searches, store it sorted by trigram. Texts shorter than three bytes have no postings.
    """
    raw = docs.select(
        document_key(), explode(array(lower("text").cast("binary"))).alias("raw")
    )
    starts = raw.filter("length(raw) >= 3").selectExpr(
        "*", f"explode(sequence(1, length(raw) - 2, {PIECE_BYTES})) at"
    )
    chunks = starts.select(
        "key", substring("raw", "at", PIECE_BYTES + 2).alias("piece")
    )
    positions = chunks.selectExpr("*", "explode(sequence(1, length(piece) - 2)) at")
    return positions.select(
        substring("piece", "at", 3).alias("trigram"), "key"
    ).distinct()


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return the ``key`` of each document that satisfies any query, with those queries' names in ``candidate_for``.

    Only the postings of the queried trigrams are read. They are grouped by document rather than by trigram, so a
    trigram that occurs in every text does not cause skew.
    """
    gram = col("trigram").cast("string")
    query_trigrams = sorted(
        {trigram for query in queries.values() for trigram in query.trigrams()}
    )
    doc_trigrams = (
        index.filter(gram.isin(query_trigrams))
        .groupBy("key")
        .agg(collect_set(gram).alias("present"))
    )
    names = array(
        *(when(query.holds(col("present")), name) for name, query in queries.items())
    )
    candidates = doc_trigrams.select(
        "key", array_compact(names.cast("array<string>")).alias("candidate_for")
    )
    return candidates.filter("size(candidate_for) > 0")


def _combine_queries(require_all: bool, parts: Iterable[Query | str]) -> Query:
    parts = tuple(dict.fromkeys(parts))
    if not require_all and MATCH_ALL in parts:
        return MATCH_ALL
    parts = tuple(part for part in parts if part != MATCH_ALL)
    return (
        parts[0]
        if len(parts) == 1 and not isinstance(parts[0], str)
        else Query(require_all, parts)
    )


def _to_query(known: set[str] | Query) -> Query:
    """Convert an analyzed subpattern, which is either the exact set of strings it matches or a query, to a query."""
    if not isinstance(known, set):
        return known
    return _combine_queries(
        False,
        (
            _combine_queries(True, (s[i : i + 3] for i in range(len(s) - 2)))
            for s in sorted(known)
        ),
    )


def _analyze_concatenation(parts: Iterable[set[str] | Query]) -> set[str] | Query:
    """Expand consecutive parts into exact strings, up to ``MAX_EXACT_STRINGS`` per run, and AND the runs together."""
    exact_strings, conjuncts = {""}, []
    for part in parts:
        if (
            isinstance(part, set)
            and len(exact_strings) * len(part) <= MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
        elif isinstance(part, set):
            conjuncts, exact_strings = [*conjuncts, exact_strings], part
        else:
            conjuncts, exact_strings = [*conjuncts, exact_strings, part], {""}
    return (
        _combine_queries(True, map(_to_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_repetition(known: set[str] | Query, quantifier: str) -> set[str] | Query:
    """Analyze a quantified subpattern. At most three repetitions are expanded, since more add no new trigrams."""
    if quantifier.startswith(("?", "{0,1}")):
        return _analyze_alternation([{""}, known])
    min_count = (
        int(re.search("[0-9]+", quantifier)[0])
        if quantifier.startswith("{")
        else int(quantifier.startswith("+"))
    )
    return _to_query(_analyze_concatenation([known] * min(min_count, 3)))


def _analyze_alternation(branches: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _combine_queries(False, map(_to_query, branches))
