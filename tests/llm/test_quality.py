"""Test the quality classifier's held-out accuracy and check its scores against the QDA formula."""

import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    read_stored_rows,
    table,
    with_conflicting_columns,
)
from trefoil.llm import jobs
from trefoil.llm.quality import (
    STATISTICS,
    fit_quality_model,
    score_quality,
    text_statistics,
)

EXAMPLE_SCHEMA = "doc_id bigint, statistics array<double>, label int"


def classify(spark, input_dir, docs, labels):
    with_conflicting_columns(table(spark, docs)).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return jobs.quality_classifier(spark, str(input_dir)).collect()


def test_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    sf_dir = f"{data_dir}/../sf0.01"
    labels = dict(read_stored_rows(sf_dir, "labels", "doc_id", "quality"))
    result = sorted(jobs.quality_classifier(spark, sf_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    for label, min_recall in ((0, 0.7), (1, 0.95)):
        eval_rows = [
            row for row in result if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in eval_rows]) >= min_recall

    held_out_ids = {row.doc_id for row in result if row.held_out}
    flipped_labels = [
        (i, 1 - label if i in held_out_ids else label) for i, label in labels.items()
    ]
    flipped_result = classify(
        spark,
        tmp_path,
        read_stored_rows(sf_dir, "documents", "doc_id", "text"),
        flipped_labels,
    )
    assert [row.score for row in sorted(flipped_result)] == pytest.approx(
        [row.score for row in result]
    )


def test_separates_classes_that_differ_only_in_variance(spark):
    n_features = len(STATISTICS)
    labels = np.arange(600) % 3 > 0
    samples = (
        np.random.default_rng(2).normal(size=(600, n_features))
        * np.where(labels, 1, 2)[:, None]
    )
    train_df = table(
        spark, list(zip(range(600), samples.tolist(), map(int, labels))), EXAMPLE_SCHEMA
    )
    model = fit_quality_model(train_df, pooling=0, shrinkage=0.25)
    result = score_quality(train_df, model).orderBy("doc_id").collect()
    assert np.mean([row.predicted for row in result] == labels) > 0.9

    classes = [samples[~labels], samples[labels]]
    pooled_cov = (
        sum(
            len(class_samples) * np.cov(class_samples.T, bias=True)
            for class_samples in classes
        )
        / 600
    )
    densities = []
    for class_samples in classes:
        scatter = len(class_samples) * np.cov(class_samples.T, bias=True)
        smoothed_cov = (scatter + n_features * pooled_cov) / (
            len(class_samples) + n_features
        )
        covariance = 0.75 * smoothed_cov + np.diag(
            0.25 * smoothed_cov.diagonal() + 1e-4
        )
        centered = samples - class_samples.mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        scale = (len(class_samples) + 1) / np.sqrt(np.linalg.det(covariance))
        densities.append(scale * np.exp(-mahalanobis_sq / 2))
    assert [row.score for row in result] == pytest.approx(
        densities[1] / sum(densities), abs=1e-9
    )


def test_handles_edge_case_texts_and_labels(spark, tiny_limits, tmp_path):
    # Generate synthetic spam by inserting symbols between words.
    docs = [(n, prose(n, 50).replace(" ", " " if n % 2 else "$$$ ")) for n in range(60)]
    docs += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, prose(1, 50)),
        (200, prose(1, 300_000)),
        docs[0],
    ]
    labels = [(n, n % 2) for n in range(60)] * 2
    labels += [(None, 1), (0, 1), (1, None), (999, 0), (103, 7)]
    result = classify(spark, tmp_path, docs, labels)
    assert len(result) == len(docs)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    assert all(
        row.predicted == row.doc_id % 2 for row in result if row.doc_id in range(60)
    )


def test_handles_missing_classes_and_empty_input(spark):
    features_df = text_statistics(table(spark, [(1, None), (2, "some words")]))
    assert features_df.where("doc_id = 1").first().statistics == [0.0] * len(STATISTICS)
    for n_examples, expected in ((0, 0.5), (3, 0.8)):
        train_df = table(
            spark, [(1, [1.0] * len(STATISTICS), 1)] * n_examples, EXAMPLE_SCHEMA
        )
        scored_df = score_quality(features_df, fit_quality_model(train_df))
        assert [row.score for row in scored_df.collect()] == pytest.approx(
            [expected] * 2
        )
    assert text_statistics(table(spark, [])).count() == 0
