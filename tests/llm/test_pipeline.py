import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records, rows
from touchline.operators.combine import create_small_dataframe
from touchline.sources.files import exists
from touchline.workspace import materialize

BENCHMARK_ITEM = generate_text(30, "item")


@pytest.fixture
def folder(spark, tmp_path):
    create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_its_target_cases(spark, folder):
    clean_rows = [
        (n, generate_text(80, n, lang), lang, f"source {n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    # The email address and credentials are synthetic test data.
    pii_text = f"{generate_text(40, 'before')} kari.7@mail.example {generate_text(40, 'after')}"
    cases = [
        (100, generate_text(80, 1, "cc"), None),
        (101, generate_text(5000, "copy")),
        (102, replace_words(generate_text(5000, "copy"), 7)),
    ]
    cases += [(103, f"{generate_text(40, 'leak')} {BENCHMARK_ITEM}"), (104, pii_text)]
    cases += [
        (
            105,
            f"😀 {generate_text(40, 'login')} token: {'c0ffee' * 4} {generate_text(40, 'key')} AKIA{'X7' * 8}.",
        )
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, clean_rows + cases + make_edge_case_rows())
    )
    input_dtypes = docs_df.dtypes
    remaining_ids = {row[0] for row in clean_rows + cases}
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_dtypes
        dropped_by_stage.append(
            remaining_ids - {doc_id for (doc_id,) in rows(docs_df.select("doc_id"))}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [{100}, {102}, {103}, set()]
    masked = pii_text.replace("kari.7@mail.example", "[EMAIL]")
    output_rows = rows(docs_df.select("doc_id", "text", "n_chars"))
    assert {
        (104, masked, len(masked)),
        *((n, text, len(text)) for n, text, *_ in clean_rows),
    } <= set(output_rows)
    masked = (
        f"😀 {generate_text(40, 'login')} [SECRET] {generate_text(40, 'key')} [SECRET]."
    )
    assert (105, masked, len(masked)) in output_rows
    assert len(output_rows) == len(set(output_rows)) and {9003, 9004, None} <= {
        row[0] for row in output_rows
    }

    mixed = records(corpus_pipeline.mix_sources(spark, docs_df, folder))
    assert {doc["copy"] for doc in mixed} == {1, 2} and {
        doc["size"] for doc in mixed
    } == {"theirs"}


def test_empty_corpus_returns_empty_mix(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    mixed_df = corpus_pipeline.run(spark, folder)
    assert (
        mixed_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
        and rows(mixed_df) == []
    )


def test_deletes_consumed_intermediate_results_and_keeps_input_corpus(
    spark, folder, monkeypatch
):
    input_paths = []

    def stage(spark, docs_df, sf_dir):
        input_paths.append(docs_df.inputFiles()[0])
        return docs_df.filter(f"doc_id != {len(input_paths)}")

    make_documents_df(spark, enumerate("abcde")).write.parquet(
        f"{folder}/documents.parquet"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("drop one", stage)] * 3)
    assert sorted(rows(corpus_pipeline.run(spark, folder).select("text"))) == [
        ("a",),
        ("e",),
    ]
    assert [exists(spark, path) for path in input_paths] == [True, False, False]
