import re
from collections import Counter
from itertools import batched, combinations

import numpy as np
import pytest
from pyspark.sql.functions import struct

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, rows, read_input_rows
from touchline.llm import frames, jobs
from touchline.llm.covariance import fit_robust_covariance, squared_mahalanobis_distance
from touchline.llm.quality import (
    COUNT_COLUMNS,
    evaluate_quality,
    compute_text_statistics,
)
from touchline.operators.combine import create_small_dataframe

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    texts = [
        "a",
        "a b",
        "a a a a",
        "x y z\n \nx y z\n \nx y z\r\n#*$ %&|<>😀",
        "ab c d a bc d",
        "A b c a b c",
    ]
    texts = [*enumerate(texts), *make_edge_case_rows()]
    stats_df = compute_text_statistics(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    assert not uses_python_udf(stats_df)
    assert_same_rows(
        stats_df.select("doc_id", *COUNT_COLUMNS),
        [(row[0], *reference_counts(row[1] or "")) for row in texts],
    )


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_covariance_estimate_is_robust_to_20_percent_outliers(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    inliers = rng.multivariate_normal([3, -2], covariance, 4000)
    datasets = {
        "clean": inliers,
        "mixed": np.concatenate([inliers, rng.normal([8, -8], 0.3, (1000, 2))]),
    }
    vectors = [
        (name, n, vector)
        for name, dataset in datasets.items()
        for n, vector in enumerate(dataset.tolist())
    ]
    points_df = create_small_dataframe(
        spark, vectors, "name string, id long, vector array<double>"
    )
    points_df = points_df.withColumn("group", struct("name"))
    estimates = {
        estimate["group"]["name"]: estimate
        for estimate in records(fit_robust_covariance(points_df, [0.01, 0.01]))
    }
    fitted_covariances = {
        name: np.linalg.inv(np.reshape(estimate["precision"], (2, 2)))
        for name, estimate in estimates.items()
    }
    assert fitted_covariances["clean"] == pytest.approx(covariance, abs=0.1)
    assert fitted_covariances["mixed"] / fitted_covariances["mixed"][
        0, 0
    ] == pytest.approx(covariance, abs=0.1)
    assert (
        estimates["mixed"]["center"] == pytest.approx([3, -2], abs=0.1)
        and estimates["mixed"]["vectors"] == 5000
    )


def test_estimate_and_distances_match_brute_force_minimum_covariance_determinant(spark):
    rng = np.random.default_rng(2)
    transform = [[1, 1], [0, 0.3]]
    datasets = [
        np.r_[rng.normal(size=(9, 2)) @ transform, rng.normal([4, -4], 1, (3, 2))]
        for _ in range(4)
    ]
    datasets = [dataset.round(3) for dataset in datasets]
    vectors = [
        ((name,), n, vector)
        for name, dataset in enumerate(datasets)
        for n, vector in enumerate(dataset.tolist())
    ]
    points_df = create_small_dataframe(
        spark, vectors, "group struct<name: int>, id long, vector array<double>"
    )
    joined_df = points_df.join(
        fit_robust_covariance(points_df, [1e-6, 1e-6]), "group"
    ).orderBy("group", "id")
    results = rows(joined_df.select("center", squared_mahalanobis_distance(2)))
    for dataset, group_rows in zip(datasets, batched(results, 12)):
        best_subset = min(
            (dataset[list(indices)] for indices in combinations(range(12), 9)),
            key=lambda x: np.linalg.det(np.cov(x.T)),
        )
        centered = dataset - best_subset.mean(axis=0)
        # Consistency correction: the central 75% of a bivariate normal distribution has 1 - ln(4) / 3 of its variance.
        distances = (
            centered @ np.linalg.inv(np.cov(best_subset.T, bias=True)) * centered
        ).sum(axis=1) * (1 - np.log(4) / 3)
        assert group_rows[0][0] == pytest.approx(best_subset.mean(axis=0))
        assert [distance for _, distance in group_rows] == pytest.approx(
            distances, rel=0.03
        )


def test_rejects_low_quality_documents_regardless_of_language_group_size(spark):
    sizes = 1, 2, 29, 30
    clean_rows = [
        (100 * size + n, generate_text(90 + 5 * n, (size, n)), f"l{size}")
        for size in sizes
        for n in range(1, size)
    ]
    low_quality_rows = [
        (100 * size, " | ".join(generate_text(100, 0).split()), f"l{size}")
        for size in sizes
    ]
    rejected_df = (
        evaluate_quality(make_documents_df(spark, clean_rows + low_quality_rows))
        .filter("NOT kept")
        .select("doc_id")
    )
    assert_same_rows(rejected_df, [row[:1] for row in low_quality_rows])


def test_detects_outliers_relative_to_each_source(spark):
    def make_table_text(seed):
        return " | ".join(generate_text(100, seed).split())

    typical_rows = [(n, generate_text(100 + n, n)) for n in range(100)] + [
        (100 + n, make_table_text(n), "aa", None) for n in range(35)
    ]
    outlier_rows = [
        (200, make_table_text(200)),
        (201, generate_text(200, 201), "aa", None),
        (202, generate_text(200, 202).upper(), "aa", "small"),
    ]
    other_rows = [
        (203, generate_text(200, 203), "aa", "small"),
        (204, make_table_text(204), "rare"),
    ]
    other_rows += [(205, generate_text(49, 205)), (206, "a b " * 50)]
    result_df = evaluate_quality(
        with_conflicting_columns(
            make_documents_df(
                spark, typical_rows + outlier_rows + other_rows + make_edge_case_rows()
            )
        )
    )
    assert result_df.count() == 142 + len(
        make_edge_case_rows()
    ) and not uses_python_udf(result_df)
    outliers_df = result_df.filter("NOT kept AND NOT base_failed AND doc_id < 9000")
    assert_same_rows(outliers_df.select("doc_id"), [(200,), (201,), (202,), (204,)])
    failed_df = result_df.filter(
        "base_failed AND NOT kept AND distance IS NULL"
    ).select("doc_id")
    assert_same_rows(
        failed_df, [(205,), (206,), (9000,), (9001,), (9002,), (9005,), (None,)]
    )


def test_handles_identical_documents_and_empty_input(spark):
    duplicates_df = make_documents_df(spark, [(1, generate_text(50, 1))] * 40)
    assert rows(evaluate_quality(duplicates_df).select("kept")) == [(True,)] * 40
    assert rows(evaluate_quality(make_documents_df(spark, []))) == []


def test_quality_predictions_match_sample_labels(spark, medium):
    is_high_quality = {
        label["doc_id"]: label["quality"] == 1
        for label in read_input_rows(medium, "labels")
    }
    results = records(jobs.quality_verdicts(spark, medium).filter("NOT base_failed"))
    matches = [
        doc["kept"] == is_high_quality[doc["doc_id"]]
        for doc in results
        if doc["doc_id"] in is_high_quality
    ]
    assert sum(matches) >= 0.99 * len(matches)
