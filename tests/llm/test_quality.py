"""Tests for text statistics against brute force and for robust covariance estimates against NumPy."""

import numpy as np
import pytest

from tests.llm.brute_force import compute_base_statistics
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, make_df
from tidecast.llm.quality import score_quality
from tidecast.llm.robust_covariance import chi_square_cdf, chi_square_quantile, fit_mcd


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)


def test_mcd_is_robust_to_20_percent_outliers(spark, as_if_large):
    rng = np.random.default_rng(0)
    covariance = np.array([[400, 240, 0], [240, 400, 50], [0, 50, 100]])
    centers = {1: np.zeros(3), 2: np.array([500, -200, 40])}
    points_by_group = {
        group: center
        + np.vstack(
            [
                rng.multivariate_normal([0] * 3, covariance, 1600),
                rng.normal(90, 3, (400, 3)),
            ]
        )
        for group, center in centers.items()
    }
    rows = [
        (group, x.tolist()) for group, points in points_by_group.items() for x in points
    ] + [(3, [1.0, 2.0, 3.0])] * 5
    estimates = {
        row.group: row
        for row in fit_mcd(
            make_df(spark, rows, "group bigint, x array<double>"), 3
        ).collect()
    }

    np.testing.assert_allclose(estimates[3].covariance, np.eye(3).ravel(), atol=1e-9)
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 3), 5)
    for group, points in points_by_group.items():
        center, fitted_covariance = np.array(estimates[group].center), np.reshape(
            estimates[group].covariance, (3, 3)
        )
        np.testing.assert_allclose(center, centers[group], atol=2)
        np.testing.assert_allclose(
            estimates[group].precision,
            np.linalg.inv(fitted_covariance).ravel(),
            atol=1e-12,
        )
        squared_distances = np.einsum(
            "ni,ij,nj->n",
            points - center,
            np.linalg.inv(fitted_covariance),
            points - center,
        )
        inliers = points[np.argsort(squared_distances)[:1500]]
        np.testing.assert_allclose(
            fitted_covariance,
            consistency_factor * np.cov(inliers.T, bias=True) + np.eye(3),
            rtol=0.03,
            atol=8,
        )


def test_statistics_for_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (18, "a#b <c>\n\n \nsame\nsame\nsame\r\n \n%|&*$")]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    scored_df = score_quality(documents(spark, rows), min_group=1000)
    expected = [
        (doc_id, *compute_base_statistics(text), not compute_base_statistics(text)[-1])
        for doc_id, text in rows
    ]
    assert_same_rows(scored_df.select(*columns, "kept"), expected)


def test_uses_per_source_baseline_with_fallback_for_small_sources(spark):
    def generate_table_text(seed: int) -> str:
        return generate_text(seed, 150).replace(" ", " | ")

    inlier_rows = [(i, generate_text(i, 40 + 3 * i), "en", "news") for i in range(300)]
    inlier_rows += [
        (300 + i, generate_table_text(i), "en", "tables") for i in range(60)
    ]
    inlier_rows += [
        (400, generate_text(0, 30_000), "en", "news"),
        (401, generate_text(1, 99), "en", "rare"),
        (402, generate_text(2, 99), None, None),
    ]
    outlier_rows = [
        (500, generate_table_text(500), "en", "news"),
        (501, generate_text(501, 150).upper(), "en", "news"),
        (502, generate_text(502, 150), "en", "tables"),
        (503, generate_table_text(503), "en", "rare"),
        (504, generate_table_text(504), None, None),
    ]
    rejected = (
        score_quality(documents(spark, inlier_rows + outlier_rows))
        .filter("NOT kept")
        .collect()
    )
    assert sorted(row.doc_id for row in rejected) == [row[0] for row in outlier_rows]
    assert not any(row.base_failed for row in rejected)


def test_reports_baseline_used_for_each_document(spark):
    rows = [(i, generate_text(i, 80), "en", "news") for i in range(50)]
    rows += [
        (50, generate_text(50, 80), "en", "rare"),
        (51, generate_text(51, 80), "de", "news"),
        (52, "too short", "en", "news"),
    ]
    expected = ["source"] * 50 + ["language", "corpus", "base_rules"]
    assert_same_rows(
        score_quality(documents(spark, rows)).select("doc_id", "yardstick"),
        list(enumerate(expected)),
    )
    assert {
        row.yardstick for row in score_quality(documents(spark, rows[:49])).collect()
    } == {"base_rules"}


def reference_mahalanobis_distances(counts):
    """Return each document's Mahalanobis distance under an MCD estimate fitted with concentration steps in NumPy."""
    ratio_specs = [
        ("n_symbols", "word_chars", 200, 0.025),
        ("n_capitals", "word_chars", 200, 0.035),
    ]
    ratio_specs += [
        ("n_dup_lines", "n_lines", 4, 0.12),
        ("n_repeat_words", "n_words", 20, 0.15),
    ]
    features = [
        np.log1p(counts.n_words),
        np.log((counts.word_chars + 100) / (counts.n_words + 20)) / 0.05,
    ]
    features += [
        np.arcsin(np.sqrt(counts[numerator] / (counts[denominator] + smoothing)))
        / scale
        for numerator, denominator, smoothing, scale in ratio_specs
    ]
    features = np.transpose(features)
    q1, center, q3 = np.quantile(features, [0.25, 0.5, 0.75], axis=0)
    variances = np.square((q3 - q1) / 1.349)
    ridge = np.diag(
        np.maximum(np.where(variances > 0, variances / 100, 1), [1, 0.25, 0, 0, 0, 0])
    )
    covariance = np.diag(variances) + ridge
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 6), 8)
    for _ in range(50):
        squared_distances = np.einsum(
            "ni,ij,nj->n",
            features - center,
            np.linalg.inv(covariance),
            features - center,
        )
        inliers = features[squared_distances <= np.quantile(squared_distances, 0.75)]
        center = inliers.mean(0)
        covariance = consistency_factor * np.cov(inliers.T, bias=True) + ridge
    return np.sqrt(squared_distances)


def test_rejects_multivariate_outlier_with_typical_individual_features(spark):
    def make_text(seed, n_symbols, n_capitals):
        words = enumerate(generate_text(seed, 400).split())
        return " ".join(
            "#" * (i < n_symbols) + (word.capitalize() if i < n_capitals else word)
            for i, word in words
        )

    rows = [(i, make_text(i, 10 + i % 21, 10 + i % 21 + i % 2)) for i in range(200)] + [
        (200, make_text(200, 14, 26))
    ]
    scored = score_quality(documents(spark, rows)).orderBy("doc_id").toPandas()
    distances = reference_mahalanobis_distances(scored)
    assert (
        list(scored.kept)
        == list(distances**2 <= chi_square_quantile(1 - 1e-4, 6))
        == [True] * 200 + [False]
    )
    np.testing.assert_allclose(scored.distance, distances, rtol=0.1, atol=0.2)
