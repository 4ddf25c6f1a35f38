"""Tests for training image and tabular classifiers."""

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.support import (
    append_input_file,
    assert_same_rows,
    make_df,
    read_input,
    get_sample_data_dir,
    collect_shuffle_stats,
)
from tidecast import limits
from tidecast.models import tree as tree_models
from tidecast.models.image_classifier import ImageClassifier
from tidecast.models.tree import (
    PartitionedTree,
    Tree,
    fit_partitioned_tree,
    fit_tree,
    open_tree,
    parse_leaf_cap,
    score_tree,
)
from tidecast.plans.image_models import (
    classifier_fine_tuning,
    digit_classifier_training,
    garment_classifier_training,
    stored_cnn_scoring,
)
from tidecast.plans.plants import (
    FEATURE_COLUMNS,
    dense_feature_classifier,
    tree_leaf_cap_search,
    tree_training_from_files,
)

GRAYSCALE_SHAPE = {"height": 28, "width": 28, "channels": 1}


def accuracy(df, prediction_col="predicted"):
    return df.select(
        F.avg((F.col("label") == F.col(prediction_col)).cast("int"))
    ).first()[0]


def test_garment_classifier_reaches_target_accuracy(spark, workspace):
    predictions_df = garment_classifier_training(
        spark, get_sample_data_dir("sf0.1"), workspace.path
    ).filter("label BETWEEN 0 AND 9")
    assert accuracy(predictions_df) >= 0.85
    assert predictions_df.filter("predicted = 4").first().predicted_name == "rain cape"
    history = (workspace / "history").load().orderBy("epoch").collect()
    assert len(history) == 10 and history[-1].test_accuracy == pytest.approx(
        accuracy(predictions_df), abs=0.005
    )
    sequential_df = garment_classifier_training(
        spark, get_sample_data_dir("sf0.1"), None, {"shards": "1", "local_steps": "99"}
    )
    assert accuracy(predictions_df) == pytest.approx(
        accuracy(sequential_df.filter("label BETWEEN 0 AND 9")), abs=0.03
    )


def test_digit_classifier_reaches_target_accuracy(spark):
    assert (
        accuracy(
            digit_classifier_training(spark, get_sample_data_dir("sf0.1")).filter(
                "label BETWEEN 0 AND 9"
            )
        )
        >= 0.8
    )


def test_fine_tuning_matches_or_improves_pretrained_accuracy(spark):
    predictions_df = classifier_fine_tuning(spark, get_sample_data_dir("sf0.1"))
    assert accuracy(predictions_df, "predicted_after") >= max(
        0.9, accuracy(predictions_df, "predicted_before")
    )
    pretrained_df = stored_cnn_scoring(spark, get_sample_data_dir("sf0.1"))
    assert (
        predictions_df.join(pretrained_df, "image_id")
        .filter("predicted <> predicted_before")
        .isEmpty()
    )


def test_holdout_images_are_all_scored_and_do_not_leak_into_training(
    spark, awkward, tmp_path, workspace
):
    append_input_file(
        tmp_path,
        "images",
        read_input(awkward, "images").filter(pc.field("split") == "train"),
    )
    predictions_df = digit_classifier_training(
        spark, awkward, (workspace / "all").path, {"epochs": "2"}
    )
    assert digit_classifier_training(
        spark, str(tmp_path), (workspace / "train").path, {"epochs": "2"}
    ).isEmpty()
    test_images = [
        image
        for image in plain.read_valid_images(awkward, "digit", **GRAYSCALE_SHAPE)
        if image["split"] == "test"
    ]
    assert_same_rows(
        predictions_df.drop("predicted"),
        [(image["image_id"], image["label"]) for image in test_images],
    )
    all_splits_model, train_only_model = (
        ImageClassifier.load(workspace / subdir)
        for subdir in ("all/serving", "train/model")
    )
    np.testing.assert_equal(all_splits_model.tensors, train_only_model.tensors)


@pytest.mark.parametrize("job", [tree_training_from_files, dense_feature_classifier])
def test_models_trained_on_labelled_files_classify_unseen_rows(spark, job):
    predictions_df = job(spark, get_sample_data_dir())
    table = read_input(get_sample_data_dir(), "feature_rows")
    assert (
        predictions_df.count()
        == np.isfinite([table[name] for name in FEATURE_COLUMNS]).all(axis=0).sum()
    )
    assert accuracy(predictions_df) >= 0.85


def brute_force_tree_accuracies(features, one_hot_labels, leaf_caps):
    """Grow a tree best-first, trying every value as a threshold, and return its accuracy at each leaf cap."""

    def find_best_split(indices):
        class_counts = one_hot_labels[indices].sum(0)
        candidates = [(0, indices, indices)]
        for values in features[indices].T:
            order = np.argsort(values)
            split_points = np.flatnonzero(np.diff(values[order])) + 1
            left_counts = one_hot_labels[indices[order]].cumsum(0)[split_points - 1]
            purity = (left_counts**2).sum(1) / split_points + (
                (class_counts - left_counts) ** 2
            ).sum(1) / (len(indices) - split_points)
            if len(split_points):
                gain = purity.max() - class_counts @ class_counts / len(indices)
                candidates.append(
                    (gain, *np.split(indices[order], [split_points[purity.argmax()]]))
                )
        return max(candidates, key=lambda candidate: candidate[0]), indices

    leaves = [find_best_split(np.arange(len(one_hot_labels)))]
    accuracies = []
    for cap in leaf_caps:
        while len(leaves) < cap:
            (_, *children), _ = leaves.pop(
                int(np.argmax([split[0] for split, _ in leaves]))
            )
            leaves += map(find_best_split, children)
        accuracies.append(
            sum(one_hot_labels[indices].sum(0).max() for _, indices in leaves)
            / len(one_hot_labels)
        )
    return accuracies


def test_leaf_capped_trees_match_brute_force_accuracy(spark, workspace):
    results = (
        tree_leaf_cap_search(spark, get_sample_data_dir(), workspace.path)
        .orderBy("max_leaf_nodes")
        .collect()
    )
    valid_pdf = (
        read_input(get_sample_data_dir(), "feature_rows")
        .to_pandas()
        .replace([np.inf, -np.inf], np.nan)
        .dropna()
    )
    features = valid_pdf[list(FEATURE_COLUMNS)].to_numpy()
    labels = valid_pdf.label.to_numpy()
    accuracies = [result.accuracy for result in results]
    expected = brute_force_tree_accuracies(
        features, labels[:, None] == np.unique(labels), [2, 4, 8, 16, 32]
    )
    assert accuracies == sorted(accuracies) and accuracies == pytest.approx(
        expected, abs=0.01
    )
    for result in results:
        tree = Tree.load(workspace / "trees" / str(result.max_leaf_nodes))
        assert (result.n_rows, result.n_leaves) == (
            len(valid_pdf),
            result.max_leaf_nodes,
        )
        assert (
            np.take(tree.labels, tree.descend(features)) == labels
        ).mean() == pytest.approx(result.accuracy)


@pytest.mark.parametrize("cap", [None, 8])
@pytest.mark.parametrize("labels", ["aaaa", "aaba"])
def test_tree_is_single_leaf_when_no_split_has_gain(spark, cap, labels):
    train_df = make_df(
        spark,
        [(label, [1.0, 2.0]) for label in labels],
        "label string, features array<double>",
    )
    tree = fit_tree(train_df, 2, cap)
    assert len(tree.nodes) == 1 and score_tree(train_df, tree).first().predicted == "a"


def test_tree_has_no_class_count_or_depth_limit(spark):
    train_df = make_df(
        spark,
        [(f"kind {i}", [float(i)]) for i in range(150)],
        "label string, features array<double>",
    )
    tree = fit_tree(train_df, 1)
    depths = {0: 0}
    for node, (*_, left, right, _) in enumerate(tree.nodes):
        depths |= dict.fromkeys({left, right} - {-1}, depths[node] + 1)
    assert len(tree.leaf_classes) == 150 and max(depths.values()) > 30
    scored_df = score_tree(train_df, tree)
    assert (
        accuracy(scored_df) == 1
        and scored_df.filter(
            tree.expression(F.col("features")) != F.col("class_no")
        ).isEmpty()
    )


def test_distributed_tree_matches_single_task_tree(spark, set_limit):
    rng = np.random.default_rng(0)
    points = rng.integers(0, 20, (200, 2)).astype(float)
    labels = np.where(points.sum(1) + rng.normal(0, 4, 200) > 19, "high", "low")
    train_df = make_df(
        spark, zip(labels.tolist(), points), "label string, features array<double>"
    )
    single_task_tree = fit_partitioned_tree(train_df, 2, min_regions=1).collect()
    set_limit(limits.MAX_SUBTREE_ROWS, 60)
    distributed_tree = fit_tree(train_df, 2)
    test_points = rng.uniform(0, 20, (1000, 2))
    assert len(distributed_tree.nodes) == len(single_task_tree.nodes) > 30
    np.testing.assert_array_equal(
        distributed_tree.descend(test_points), single_task_tree.descend(test_points)
    )


def test_tree_training_uses_one_pass_per_level_and_one_shuffle_for_subtrees(
    spark, set_limit, monkeypatch
):
    # Each point has one label per coordinate bit, so the best split always halves a node.
    x, y = F.col("id") % 64, F.floor(F.col("id") / 64)
    bit_flags = [(x, y)[bit % 2].bitwiseAND(32 >> bit // 2) > 0 for bit in range(12)]
    labels = F.array(
        *(
            F.concat(F.lit(f"{bit}"), is_set.cast("string"))
            for bit, is_set in enumerate(bit_flags)
        )
    )
    features = F.array(x, y).cast("array<double>").alias("features")
    train_df = spark.range(4096).select(F.explode(labels).alias("label"), features)
    single_task_tree = fit_partitioned_tree(train_df, 2, min_regions=1).collect()
    original_split = tree_models._TreeBuilder.split
    original_subtrees = tree_models._subtrees
    level_widths = []
    shuffles = []

    def spy_split(builder, regions):
        level_widths.append(len(regions))
        original_split(builder, regions)

    def spy_subtrees(cells, n_regions, *bins):
        subtrees_df = original_subtrees(cells, 8, *bins)
        shuffles.extend(collect_shuffle_stats(subtrees_df))
        return subtrees_df

    monkeypatch.setattr(tree_models._TreeBuilder, "split", spy_split)
    monkeypatch.setattr(tree_models, "_subtrees", spy_subtrees)
    set_limit(limits.MAX_SUBTREE_ROWS, 48)
    distributed_tree = fit_tree(train_df, 2)
    assert level_widths == [2**level for level in range(10)] and len(shuffles) == 1
    assert sorted(distributed_tree.nodes[:, [0, 1, 4]].tolist()) == sorted(
        single_task_tree.nodes[:, [0, 1, 4]].tolist()
    )


def test_tree_trained_from_files_has_a_subtree_per_core_and_is_never_collected(
    spark, workspace, monkeypatch
):
    monkeypatch.delattr(PartitionedTree, "collect")
    assert (
        accuracy(tree_training_from_files(spark, get_sample_data_dir(), workspace.path))
        >= 0.85
    )
    assert (
        open_tree(workspace / "model").subtrees.count()
        >= spark.sparkContext.defaultParallelism
    )


def test_partitioned_tree_scoring_matches_collected_tree(spark, workspace):
    rng = np.random.default_rng(0)
    points = rng.integers(0, 20, (300, 2)).astype(float)
    labels = np.where(points[:, 0] < 5, "pure", rng.choice(["high", "low"], 300))
    train_df = make_df(
        spark, zip(labels.tolist(), points), "label string, features array<double>"
    )
    fit_partitioned_tree(train_df, 2, min_regions=4).save(workspace)
    grid_df = spark.range(90_000).select(
        "id", F.array(F.col("id") % 300 / 15, F.col("id") / 4500).alias("features")
    )
    malformed_df = make_df(
        spark,
        [(-1, None), (-2, [1.0]), (-3, [None, 1.0])],
        "id bigint, features array<double>",
    )
    collected_tree = fit_partitioned_tree(train_df, 2, min_regions=1).collect()
    assert_same_rows(
        *(
            score_tree(grid_df.union(malformed_df), tree)
            for tree in (open_tree(workspace), collected_tree)
        )
    )


@pytest.mark.parametrize("text", ["1", "0", "-2", "2.0", "two", "", " 4", "٤"])
def test_leaf_cap_must_be_an_integer_above_one(text):
    with pytest.raises(ValueError, match="integer above 1"):
        parse_leaf_cap(text)
