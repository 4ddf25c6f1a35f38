"""Decision tree classifiers on an array column ``features``, trained with Gini impurity.

Rows are aggregated once into counts per class and combination of feature quantile bins ("cells"). The bin edges are
the candidate thresholds. Trees are trained on those counts, with no limit on the number of labels or the depth.
"""

import heapq
import json
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidecast.functions.arrays import all_finite
from tidecast.limits import MAX_BROADCAST_BYTES, MAX_SUBTREE_ROWS
from tidecast.operators.skew import broadcast_if_small, lookup_join, estimate_task_count
from tidecast.operators.tasks import batch_to_rows
from tidecast.session import checkpoint_to_shared_folder, create_local_dataframe
from tidecast.shipping import ship_package
from tidecast.sources.model_store import (
    ANY_LENGTH,
    ModelError,
    load_description,
    load_model,
    load_tensors,
    save_model,
)
from tidecast.sources.workspace import Location

LEAF = -1
_SHAPES = {"nodes": (ANY_LENGTH, 5)}
_BINS = 256
_MAX_EXPRESSION_NODES = 63
# Each pass recomputes the joins of every level since the last checkpoint.
_LEVELS_PER_CHECKPOINT = 4
# Levels with at most this many histogram entries are split on the driver to avoid a shuffle.
_MAX_COLLECTED_TOTALS = 1 << 18
_SCORING_BATCH_SIZE = 1 << 14
_GROUPS_PER_TASK = 64
_SUBTREES = "subtrees"
_SUBTREE_FIELDS = "region int, nodes array<double>"
_SPLIT_FIELDS = "node int, gain double, feature bigint, last_left_bin bigint, sides array<array<double>>"


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as ``nodes``, root first: feature (1-based, or ``LEAF``), threshold, left, right, class.

    Rows go left when their feature is at most the threshold. ``labels`` holds the class names, if known.
    """

    nodes: np.ndarray
    n_features: int
    labels: Sequence[str] = ()

    def __post_init__(self) -> None:
        visited = np.zeros(len(self.nodes), bool)
        level = np.array([0])
        while len(level):
            if (
                level.min() < 0
                or level.max() >= len(self.nodes)
                or visited[level].any()
            ):
                raise ModelError("The nodes do not form a tree")
            visited[level] = True
            splits = self.nodes[level][self.nodes[level, 0] != LEAF]
            if not np.isin(splits[:, 0], range(1, self.n_features + 1)).all():
                raise ModelError(
                    f"The tree tests a feature other than 1 to {self.n_features}"
                )
            level = splits[:, 2:4].astype(int).ravel()

    @classmethod
    def from_table(cls, weights: DataFrame, name: str, n_features: int) -> "Tree":
        """Load an externally trained tree from a table of tensors."""
        return cls(load_tensors(weights, name, _SHAPES)["nodes"], n_features)

    def save(self, output: Location) -> None:
        """Save the tree to ``output``."""
        description = {"n_features": self.n_features, "labels": list(self.labels)}
        save_model(output, "tree", {"nodes": self.nodes}, description)

    @classmethod
    def load(cls, folder: Location) -> "Tree":
        """Load an entire saved tree into memory. For scoring, ``open_tree`` is sufficient."""
        tree = open_tree(folder)
        return tree.collect() if isinstance(tree, PartitionedTree) else tree

    @property
    def leaf_classes(self) -> np.ndarray:
        """The class of every leaf."""
        return self.nodes[self.nodes[:, 0] == LEAF, 4].astype(int)

    def expression(self, features: Column) -> Column:
        """Build the predicted class column: nested CASE expressions for a small tree, otherwise a node traversal."""
        if len(self.nodes) <= _MAX_EXPRESSION_NODES:
            return self._cases(features, 0)
        node_table = F.from_json(
            F.lit(json.dumps(self.nodes.tolist())), "array<array<double>>"
        )
        depth, level = 0, self.nodes[:1]
        while len(
            level := self.nodes[level[level[:, 0] != LEAF, 2:4].astype(int).ravel()]
        ):
            depth += 1

        def get_next_node(node: Column, _: Column) -> Column:
            child = F.when(
                features[node[0].cast("int") - 1] <= node[1], node[2]
            ).otherwise(node[3])
            return F.when(node[0] == LEAF, node).otherwise(
                node_table[child.cast("int")]
            )

        return F.aggregate(
            F.array_repeat(F.lit(0), depth), node_table[0], get_next_node
        )[4].cast("int")

    def _cases(self, features: Column, node: int) -> Column:
        feature, threshold, left, right, class_no = self.nodes[node].tolist()
        if feature == LEAF:
            return F.lit(int(class_no))
        left_expr, right_expr = (
            self._cases(features, int(child)) for child in (left, right)
        )
        return F.when(features[int(feature) - 1] <= threshold, left_expr).otherwise(
            right_expr
        )

    def descend(self, features: np.ndarray) -> np.ndarray:
        """Predict the class of each row of a feature matrix."""
        feature, threshold, left, right, class_no = self.nodes.T
        node_ids = np.zeros(len(features), int)
        while len(active_rows := np.flatnonzero(feature[node_ids] != LEAF)):
            active_nodes = node_ids[active_rows]
            goes_left = (
                features[active_rows, feature[active_nodes].astype(int) - 1]
                <= threshold[active_nodes]
            )
            node_ids[active_rows] = np.where(
                goes_left, left[active_nodes], right[active_nodes]
            )
        return class_no[node_ids].astype(np.int32)


@dataclass(frozen=True)
class PartitionedTree:
    """A distributed tree. Each leaf of the small ``top`` maps to a ``region`` whose ``nodes`` are in ``subtrees``."""

    top: Tree
    subtrees: DataFrame
    labels: Sequence[str]

    def save(self, output: Location) -> None:
        """Save the tree to ``output`` without collecting its subtrees."""
        description = {"n_features": self.top.n_features, "labels": list(self.labels)}
        save_model(
            output,
            "top",
            {"nodes": self.top.nodes},
            description,
            {_SUBTREES: self.subtrees},
        )

    def collect(self) -> Tree:
        """Collect the subtrees and merge them with the top into a single in-memory tree."""
        subtrees = {
            row["region"]: row["nodes"].reshape(-1, 5)
            for row in batch_to_rows(self.subtrees.toArrow())
        }
        top = self.top.nodes.copy()
        descendants = []
        n_nodes = len(self.top.nodes)
        for leaf in np.flatnonzero(top[:, 0] == LEAF):
            nodes = subtrees[int(top[leaf, 4])]
            nodes = nodes + np.outer(nodes[:, 0] != LEAF, [0, 0, 1, 1, 0]) * (
                n_nodes - 1
            )
            top[leaf] = nodes[0]
            descendants.append(nodes[1:])
            n_nodes += len(nodes) - 1
        return Tree(
            np.concatenate([top, *descendants]), self.top.n_features, self.labels
        )


def open_tree(folder: Location) -> Tree | PartitionedTree:
    """Open a saved tree as a ``Tree`` or a ``PartitionedTree``, depending on how it was saved."""
    version = folder.current()
    description = load_description(version)
    if not (version / _SUBTREES).exists():
        return Tree(load_model(version, "tree", _SHAPES)["nodes"], **description)
    top = Tree(load_model(version, "top", _SHAPES)["nodes"], description["n_features"])
    subtrees = folder.spark.read.schema(_SUBTREE_FIELDS).parquet(
        (version / _SUBTREES).path
    )
    return PartitionedTree(top, subtrees, description["labels"])


def _predict_class_expr(df: DataFrame, tree: Tree) -> Column:
    features = F.col("features")
    has_valid_features = (F.array_size(features) == tree.n_features) & all_finite(
        features
    )

    @F.arrow_udf("int")
    def predict_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            tree.descend(batch.flatten().to_numpy().reshape(-1, tree.n_features))
        )

    if len(tree.nodes) <= _MAX_EXPRESSION_NODES:
        class_no = tree.expression(features)
    else:
        ship_package(df.sparkSession)
        class_no = predict_batch(
            F.when(has_valid_features, features).otherwise(
                F.lit([0.0] * tree.n_features)
            )
        )
    return F.when(has_valid_features, class_no)


def _with_class_by_region(df: DataFrame, tree: PartitionedTree) -> DataFrame:
    """Add ``class_no`` by routing rows through the top tree and cogrouping bounded batches with their subtree."""
    columns = df.columns
    n_features = tree.top.n_features

    def predict_group(rows: pa.Table, subtree: pa.Table) -> pa.Table:
        classes = pa.nulls(len(rows), pa.int32())
        if len(rows) and rows["_region"][0].as_py() != LEAF:
            if not len(subtree):
                raise ModelError(
                    f"The subtree of region {rows['_region'][0]} is missing"
                )
            list_columns = (subtree["nodes"], rows["features"])
            nodes, features = (
                column.combine_chunks().flatten().to_numpy() for column in list_columns
            )
            classes = pa.array(
                Tree(nodes.reshape(-1, 5), n_features).descend(
                    features.reshape(-1, n_features)
                )
            )
        return rows.select(columns).append_column("class_no", classes)

    routed = df.withColumn(
        "_region", F.coalesce(_predict_class_expr(df, tree.top), F.lit(LEAF))
    )
    salt_counts = checkpoint_to_shared_folder(
        routed.groupBy("_region").agg(
            F.ceil(F.count("*") / _SCORING_BATCH_SIZE).alias("_n_parts")
        )
    )
    rows = lookup_join(routed, salt_counts, ["_region"], columns)
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*columns), F.col("_n_parts")))
    subtrees = tree.subtrees.withColumnRenamed("region", "_region").join(
        broadcast_if_small(salt_counts), "_region"
    )
    subtrees = subtrees.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.col("_n_parts") - 1))
    )
    n_tasks = estimate_task_count(
        df, salt_counts.select(F.sum("_n_parts")).first()[0] or 0, _GROUPS_PER_TASK
    )
    rows, subtrees = (
        side.repartition(n_tasks, "_region", "_part").groupBy("_region", "_part")
        for side in (rows, subtrees)
    )
    return rows.cogroup(subtrees).applyInArrow(
        predict_group, StructType([*df.schema, *StructType.fromDDL("class_no int")])
    )


def score_tree(df: DataFrame, tree: Tree | PartitionedTree) -> DataFrame:
    """Add ``class_no`` and, if the tree has labels, the ``predicted`` label. Both are NULL if a feature is missing."""
    if isinstance(tree, PartitionedTree):
        scored = _with_class_by_region(df.drop("class_no"), tree)
    else:
        scored = df.withColumn("class_no", _predict_class_expr(df, tree))
    return (
        scored.withColumn("predicted", F.get(F.lit(list(tree.labels)), "class_no"))
        if tree.labels
        else scored
    )


def parse_leaf_cap(text: str | int) -> int:
    """A cap on the number of leaves, which must be an integer above 1."""
    digits = str(text)
    if not (digits.isascii() and digits.isdigit() and int(digits) > 1):
        raise ValueError(f"max_leaf_nodes must be an integer above 1, not {text!r}")
    return int(digits)


class _BinnedCounts(NamedTuple):
    """The row ``count`` per combination of ``bins`` and ``class_no``, with the bin thresholds and class labels."""

    cells: DataFrame
    bins: list[str]
    thresholds: list[np.ndarray]
    labels: list[str]
    class_counts: np.ndarray


def _count_by_bins(df: DataFrame, n_features: int) -> _BinnedCounts:
    label_counts = sorted(df.groupBy("label").count().collect())
    if not label_counts:
        raise ValueError("There are no labelled rows to train on")
    labels, class_counts = map(list, zip(*label_counts))
    class_rows = [
        {"label": label, "class_no": class_no} for class_no, label in enumerate(labels)
    ]
    class_lookup = broadcast_if_small(
        create_local_dataframe(
            df.sparkSession, class_rows, "label string, class_no int"
        )
    )
    feature_columns, bins = (
        [f"{prefix}{i}" for i in range(n_features)] for prefix in ("x", "bin")
    )
    flattened = df.select(
        "label",
        *(F.col("features")[i].alias(name) for i, name in enumerate(feature_columns)),
    )
    probabilities = [i / _BINS for i in range(1, _BINS)]
    thresholds = [
        np.unique(quantiles)
        for quantiles in flattened.approxQuantile(
            feature_columns, probabilities, 0.1 / _BINS
        )
    ]
    edges = [
        [-np.inf, *np.nextafter(quantiles, np.inf).tolist(), np.inf]
        for quantiles in thresholds
    ]
    binned = Bucketizer(
        splitsArray=edges, inputCols=feature_columns, outputCols=bins
    ).transform(flattened)
    cells = checkpoint_to_shared_folder(
        binned.groupBy(*bins, "label").count().join(class_lookup, "label").drop("label")
    )
    return _BinnedCounts(cells, bins, thresholds, labels, np.array(class_counts, float))


@dataclass(eq=False)
class _Region:
    """Training state of a node: row count, impurity, majority class and that class's row count (``n_right``)."""

    node: int
    n_rows: float
    impurity: float
    class_no: float
    n_right: float
    is_measured: bool = False
    gain: float = 0.0
    feature: int = 0
    last_left_bin: int = 0
    children: list["_Region"] = field(default_factory=list)

    def promise(self) -> float:
        """Return the gain of the best split, or its upper bound if the node has not been evaluated yet."""
        return self.gain if self.is_measured else self.impurity


def _summarize_class_counts(counts: np.ndarray, classes: Sequence[int]) -> list[float]:
    """Return the ``_Region`` statistics: row count, impurity, majority class and majority class count."""
    return [
        float(value)
        for value in (
            counts.sum(),
            _impurity(counts),
            classes[counts.argmax()],
            counts.max(),
        )
    ]


def _best_split(histogram: np.ndarray) -> tuple[float, int, int, np.ndarray]:
    """Return the best split's gain (0 if within rounding error), feature, last left bin and left class counts."""
    left_counts = histogram.cumsum(axis=1)
    counts = left_counts[0, -1]
    gains = _impurity(counts) - _impurity(left_counts) - _impurity(counts - left_counts)
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        float(gains[best] * (gains[best] > 1e-12 * counts.sum())),
        *best,
        left_counts[best],
    )


def _impurity(counts: np.ndarray) -> np.ndarray:
    """Return the Gini impurity weighted by the row count."""
    n_rows = counts.sum(-1)
    return n_rows - np.square(counts).sum(-1) / np.maximum(n_rows, 1)


def _plan_best_first_splits(
    root: _Region, max_leaves: int
) -> tuple[list[_Region], list[_Region]]:
    """Return the regions to split in best-first order, and the unevaluated regions that could change that list."""
    splits = []
    unevaluated = []
    leaf_heap = [(-root.promise(), 0, root)]
    while leaf_heap and len(splits) + 1 < max_leaves:
        _, _, region = heapq.heappop(leaf_heap)
        if region.promise() <= 1e-12 * region.n_rows:
            continue
        if not region.is_measured:
            unevaluated.append(region)
            continue
        splits.append(region)
        for tiebreaker, child in enumerate(region.children, 2 * len(splits)):
            heapq.heappush(leaf_heap, (-child.promise(), tiebreaker, child))
    return splits, unevaluated


def _choose_split(totals: pa.Table) -> pa.Table:
    """Find a node's best split from its row counts per feature, bin and class."""
    features, bins, counts = (
        totals[name].to_numpy().astype(np.int64) for name in ("feature", "bin", "count")
    )
    classes, class_indices = np.unique(totals["class_no"], return_inverse=True)
    histogram = np.zeros((features.max() + 1, _BINS, len(classes)))
    histogram[features, bins, class_indices] = counts
    gain, feature, last_left_bin, left_counts = _best_split(histogram)
    child_stats = [
        _summarize_class_counts(side, classes)
        for side in (left_counts, histogram[0].sum(0) - left_counts)
    ]
    split = {
        "gain": [gain],
        "feature": [feature],
        "last_left_bin": [last_left_bin],
        "sides": [child_stats],
    }
    return pa.table({"node": totals["node"][:1], **split})


class _TreeBuilder:
    """Builds a tree level by level, tracking the ``node`` that each cell is assigned to.

    A single aggregation evaluates all nodes in a level, and a join to their splits reassigns the cells to child
    nodes. For wide levels, splits are chosen on the executors and only one row per node is collected.
    """

    def __init__(self, binned: _BinnedCounts) -> None:
        self.root = _Region(
            0, *_summarize_class_counts(binned.class_counts, range(len(binned.labels)))
        )
        self._bins = binned.bins
        self._totals_per_node = len(binned.bins) * _BINS * len(binned.labels)
        self._cells = binned.cells.withColumn("node", F.lit(0))
        self._n_nodes = 1
        self._n_levels = 0
        ship_package(binned.cells.sparkSession)

    def _joined(self, rows: list[dict], schema: str, how: str) -> DataFrame:
        spark = self._cells.sparkSession
        lookup = create_local_dataframe(spark, rows, f"node int, {schema}")
        can_broadcast = len(rows) * len(lookup.columns) * 8 <= MAX_BROADCAST_BYTES.of(
            spark
        )
        return self._cells.join(
            F.broadcast(lookup) if can_broadcast else lookup, "node", how
        )

    def cells_in(self, regions: list[_Region]) -> DataFrame:
        """Return the cells of the given leaves, with each leaf's index in ``regions`` as ``region``."""
        return self._joined(
            [{"node": leaf.node, "region": i} for i, leaf in enumerate(regions)],
            "region int",
            "inner",
        )

    def _choose_splits(self, totals: DataFrame, n_nodes: int) -> dict[int, dict]:
        if n_nodes * self._totals_per_node > _MAX_COLLECTED_TOTALS:
            best_splits = (
                totals.groupBy("node")
                .applyInArrow(_choose_split, _SPLIT_FIELDS)
                .toArrow()
            )
        else:
            collected = totals.toArrow()
            by_node = (
                collected.filter(pc.equal(collected["node"], node))
                for node in collected["node"].unique()
            )
            best_splits = pa.concat_tables(map(_choose_split, by_node))
        return {split["node"]: split for split in best_splits.to_pylist()}

    def split(self, regions: list[_Region]) -> None:
        """Find the best split of each given leaf and, if the gain is positive, reassign its cells to the children."""
        if self._n_levels and self._n_levels % _LEVELS_PER_CHECKPOINT == 0:
            self._cells = checkpoint_to_shared_folder(self._cells)
        self._n_levels += 1
        bins = F.array(*self._bins)
        active_cells = self._cells.filter(
            f"node IN ({', '.join(str(region.node) for region in regions)})"
        )
        by_feature = active_cells.select(
            "*", F.posexplode(bins).alias("feature", "bin")
        )
        totals = by_feature.groupBy("node", "feature", "bin", "class_no").agg(
            F.sum("count").alias("count")
        )
        splits = self._choose_splits(totals, len(regions))
        applied_splits = []
        for region in regions:
            _, region.gain, region.feature, region.last_left_bin, child_stats = splits[
                region.node
            ].values()
            region.is_measured = True
            if region.gain:
                region.children = [
                    _Region(node, *stats)
                    for node, stats in enumerate(child_stats, self._n_nodes)
                ]
                applied_splits.append(splits[region.node] | {"left": self._n_nodes})
                self._n_nodes += 2
        goes_right = bins[F.col("feature")] > F.col("last_left_bin")
        next_node = F.coalesce(F.col("left") + goes_right.cast("int"), "node")
        joined = self._joined(
            applied_splits, "feature int, last_left_bin int, left int", "left"
        )
        self._cells = joined.withColumn("node", next_node).select(self._cells.columns)


class CappedTree(NamedTuple):
    """A leaf-limited tree with its training row count and training accuracy."""

    tree: Tree
    n_rows: int
    accuracy: float


def fit_capped_trees(
    df: DataFrame, n_features: int, leaf_limits: Sequence[int]
) -> list[CappedTree]:
    """Fit one tree per leaf limit, always splitting the leaf with the largest impurity decrease.

    Each pass over the counts evaluates only the leaves that could be split next. Each tree is a prefix of the largest.
    """
    binned = _count_by_bins(df, n_features)
    builder = _TreeBuilder(binned)
    root = builder.root
    splits, unevaluated = _plan_best_first_splits(root, max(leaf_limits))
    while unevaluated:
        builder.split(unevaluated)
        splits, unevaluated = _plan_best_first_splits(root, max(leaf_limits))

    def build_tree(split_regions: list[_Region]) -> CappedTree:
        regions = [
            root,
            *(child for region in split_regions for child in region.children),
        ]
        nodes = {region: [LEAF, 0, LEAF, LEAF, region.class_no] for region in regions}
        for i, region in enumerate(split_regions):
            threshold = binned.thresholds[region.feature][region.last_left_bin]
            nodes[region] = [region.feature + 1, threshold, 2 * i + 1, 2 * i + 2, LEAF]
        n_correct = sum(leaf.n_right for leaf in set(regions) - set(split_regions))
        tree = Tree(np.array(list(nodes.values()), float), n_features, binned.labels)
        return CappedTree(tree, int(root.n_rows), n_correct / root.n_rows)

    return [build_tree(splits[: max_leaves - 1]) for max_leaves in leaf_limits]


def _grow_local_subtree(cells: pa.Table, bins: list[str]) -> np.ndarray:
    """Grow a full subtree from ``cells`` in memory and return its nodes, with bin indices in place of thresholds."""
    binned = np.column_stack([cells[name] for name in bins]).astype(
        np.int64
    ) + _BINS * np.arange(len(bins))
    classes = cells["class_no"].to_numpy()
    counts = cells["count"].to_numpy()
    queue = deque([np.arange(len(classes))])
    nodes = []
    while queue:
        cell_ids = queue.popleft()
        node_classes, class_indices = np.unique(classes[cell_ids], return_inverse=True)
        flat_indices = (
            binned[cell_ids] * len(node_classes) + class_indices[:, None]
        ).ravel()
        histogram = np.bincount(
            flat_indices,
            counts[cell_ids].repeat(len(bins)),
            len(bins) * _BINS * len(node_classes),
        )
        gain, feature, last_left_bin, _ = _best_split(
            histogram.reshape(len(bins), _BINS, -1)
        )
        if gain:
            left = len(nodes) + len(queue) + 1
            nodes.append([feature + 1, last_left_bin, left, left + 1, LEAF])
            goes_left = binned[cell_ids, feature] % _BINS <= last_left_bin
            queue += [cell_ids[goes_left], cell_ids[~goes_left]]
        else:
            nodes.append(
                [
                    LEAF,
                    0,
                    LEAF,
                    LEAF,
                    node_classes[np.bincount(class_indices, counts[cell_ids]).argmax()],
                ]
            )
    return np.array(nodes, np.int32)


def _subtrees(
    cells: DataFrame, n_regions: int, bins: list[str], thresholds: list[np.ndarray]
) -> DataFrame:
    """Partition the cells by ``region`` in a single shuffle and fit each region's subtree in its own task."""

    def fit_subtree(group: pa.Table) -> pa.Table:
        nodes = _grow_local_subtree(group, bins).astype(float)
        for feature, candidates in enumerate(thresholds, 1):
            nodes[nodes[:, 0] == feature, 1] = candidates[
                nodes[nodes[:, 0] == feature, 1].astype(int)
            ]
        return pa.table({"region": group["region"][:1], "nodes": [nodes.ravel()]})

    return (
        cells.repartitionById(max(n_regions, 1), "region")
        .groupBy("region")
        .applyInArrow(fit_subtree, _SUBTREE_FIELDS)
    )


def _split_top(builder: _TreeBuilder, max_rows: int, min_regions: int) -> None:
    """Split level by level until no splittable region exceeds ``max_rows``, aiming for at least ``min_regions``."""
    frontier = [builder.root]
    for level in count():
        # Each level adds at least one region, so an unbalanced tree need not be split until its regions are equal.
        row_limit = (
            min(max_rows, builder.root.n_rows / min_regions)
            if level < min_regions
            else max_rows
        )
        oversized = [
            region
            for region in frontier
            if region.promise() > 0 and region.n_rows > row_limit
        ]
        if not oversized:
            return
        builder.split(oversized)
        frontier = [child for region in oversized for child in region.children]


def fit_partitioned_tree(
    df: DataFrame, n_features: int, min_regions: int | None = None
) -> PartitionedTree:
    """Fit a tree on all rows, which must have a ``label`` and finite ``features``. The input is scanned several times.

    The tree grows until no split reduces impurity, so with noisy labels its size scales with the data. Aggregations
    split the top into at least ``min_regions`` (default: one per core). A task then finishes each by the same rule.
    """
    spark = df.sparkSession
    binned = _count_by_bins(df, n_features)
    builder = _TreeBuilder(binned)
    _split_top(
        builder,
        MAX_SUBTREE_ROWS.of(spark),
        min_regions or spark.sparkContext.defaultParallelism,
    )
    bfs_order = [builder.root]
    nodes = {}
    for region in bfs_order:
        if region.gain:
            threshold = binned.thresholds[region.feature][region.last_left_bin]
            nodes[region] = [
                region.feature + 1,
                threshold,
                len(bfs_order),
                len(bfs_order) + 1,
                LEAF,
            ]
            bfs_order += region.children
    pending = [
        region for region in bfs_order if not region.gain and region.promise() > 0
    ]
    finished = [
        region for region in bfs_order if not region.gain and region.promise() <= 0
    ]
    nodes |= {
        region: [LEAF, 0, LEAF, LEAF, region_id]
        for region_id, region in enumerate(pending + finished)
    }
    leaves = [
        {
            "region": region_id,
            "nodes": np.array([LEAF, 0, LEAF, LEAF, region.class_no], float),
        }
        for region_id, region in enumerate(finished, len(pending))
    ]
    fitted = _subtrees(
        builder.cells_in(pending), len(pending), binned.bins, binned.thresholds
    )
    subtrees = checkpoint_to_shared_folder(
        fitted.union(create_local_dataframe(spark, leaves, _SUBTREE_FIELDS))
    )
    return PartitionedTree(
        Tree(np.array([nodes[region] for region in bfs_order], float), n_features),
        subtrees,
        binned.labels,
    )


def fit_tree(df: DataFrame, n_features: int, max_leaf_nodes: int | None = None) -> Tree:
    """Fit an in-memory tree: best-first up to ``max_leaf_nodes`` if set, otherwise via ``fit_partitioned_tree``."""
    if max_leaf_nodes is not None:
        return fit_capped_trees(df, n_features, [max_leaf_nodes])[0].tree
    return fit_partitioned_tree(df, n_features).collect()
