"""Exchanging trees with Spark ML: its bins, the nodes of its models, and models made of nodes."""

import json
import time
from collections.abc import Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from latebird.models.histograms import Bins
from latebird.models.leaves import Leaves
from latebird.runtime import run_concurrently, new_scratch_path
from latebird.sources.ensembles import load_ensemble

_CLASSIFICATION_TREE_CLASS = (
    "org.apache.spark.ml.classification.DecisionTreeClassificationModel"
)
_REGRESSION_TREE_CLASS = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
_DOUBLE_LIST_TYPE = pa.list_(pa.float64())
_SPLIT_FIELDS = {
    "featureIndex": pa.int32(),
    "leftCategoriesOrThreshold": _DOUBLE_LIST_TYPE,
    "numCategories": pa.int32(),
}
_NODE_FIELDS = {
    "id": pa.int32(),
    "prediction": pa.float64(),
    "impurity": pa.float64(),
    "impurityStats": _DOUBLE_LIST_TYPE,
    "rawCount": pa.int64(),
    "gain": pa.float64(),
    "leftChild": pa.int32(),
    "rightChild": pa.int32(),
    "split": pa.struct(_SPLIT_FIELDS),
}

_leaf_index_cache: WeakKeyDictionary[Model, Leaves] = WeakKeyDictionary()


@dataclass
class Node:
    """The residuals that reach a node, and its split. Children are places in the tree's list."""

    rows: int
    total: float
    squares: float = 0.0
    gain: float = -1.0
    children: tuple[int, ...] = ()
    # The feature, its left levels or its threshold, and its number of levels or -1.
    split: tuple[int, Sequence[float], int] = (-1, (), -1)

    @property
    def mean(self) -> float:
        """What the node predicts."""
        return self.total / self.rows


def get_scala_object(spark: SparkSession, name: str) -> JavaObject:
    """The singleton of that name within ``org.apache.spark``."""
    return getattr(getattr(spark._jvm, f"org.apache.spark.{name}$"), "MODULE$")


def spark_bins(rows: DataFrame, learner: Estimator) -> Bins:
    """The bins that ``learner`` would choose for ``rows``. Only the JVM tells them."""
    jvm = rows.sparkSession._jvm

    def ml(name: str) -> JavaObject:
        return get_scala_object(rows.sparkSession, f"ml.{name}")

    tree = DecisionTreeRegressor(maxBins=learner.getMaxBins())
    java_tree = tree._to_java()
    levels = ml("util.MetadataUtils").getCategoricalFeatures(
        rows._jdf.schema().apply("features")
    )
    no_classes = jvm.scala.Option.empty()
    points = ml("util.DatasetUtils").extractInstances(java_tree, rows._jdf, no_classes)
    strategy = java_tree.getOldStrategy(levels)
    layout = ml("tree.impl.DecisionTreeMetadata").buildMetadata(
        points, strategy, 1, "all"
    )
    splits = ml("tree.impl.RandomForest").findSplits(points, layout, learner.getSeed())
    return build_bins(layout, splits, levels)


def build_bins(layout: JavaObject, splits: JavaObject, levels: JavaObject) -> Bins:
    """The bins between the splits that a learner considers, and of each category's levels."""
    thresholds = {
        feature: np.array([split.threshold() for split in candidates])
        for feature, candidates in enumerate(splits)
        if layout.isContinuous(feature)
    }
    sizes = [
        len(thresholds[feature]) + 1 if feature in thresholds else levels.apply(feature)
        for feature in range(len(splits))
    ]
    return Bins(sizes, thresholds)


def build_gbt_model(
    spark: SparkSession,
    kind: type[Model],
    learner: Estimator,
    trees: Sequence[list[Node]],
    feature_count: int,
) -> Model:
    """Boosted trees as a model of that ``kind``."""
    saved = [
        [_serialize_node(number, node) for number, node in enumerate(tree)]
        for tree in trees
    ]
    weights = [tree_weight(learner, number) for number in range(len(trees))]
    return _build_ensemble(
        spark, kind, learner, saved, weights, numFeatures=feature_count
    )


def build_forest_model(
    spark: SparkSession,
    learner: Estimator,
    trees: Sequence[list[tuple]],
    feature_count: int,
    classes: int,
) -> RandomForestClassificationModel:
    """Trees whose nodes are given as Spark saves them, as a forest."""
    kind = RandomForestClassificationModel
    sizes = {"numFeatures": feature_count}
    return _build_ensemble(
        spark, kind, learner, trees, [1.0] * len(trees), numClasses=classes, **sizes
    )


def _build_ensemble(
    spark: SparkSession,
    kind: type[Model],
    learner: Estimator,
    trees: Sequence[list[tuple]],
    weights: Sequence[float],
    **sizes: int,
) -> Model:
    """Write trees in the form in which Spark saves them, and load them as a ``kind``."""
    is_forest = kind is RandomForestClassificationModel

    def metadata(name: str, uid: str, params: dict, **more: int) -> str:
        header = {"class": name, "uid": uid, "sparkVersion": version, "timestamp": now}
        defaults = {"impurity": "gini" if is_forest else "variance"}
        return json.dumps(
            {**header, "paramMap": params, "defaultParamMap": defaults, **more}
        )

    def one_file(**columns: Sequence) -> DataFrameWriter:
        return spark.createDataFrame(pa.table(columns)).coalesce(1).write

    folder = new_scratch_path(spark, "trees")
    version = spark.version
    now = int(1000 * time.time())
    given = filter(learner.isSet, learner.params)
    params = {param.name: learner.getOrDefault(param) for param in given}
    name = f"{kind.__module__}.{kind.__name__}".replace("pyspark", "org.apache.spark")
    whole = metadata(name, learner.uid, params, **sizes, numTrees=len(trees))
    tree_name = _CLASSIFICATION_TREE_CLASS if is_forest else _REGRESSION_TREE_CLASS
    numbers = np.arange(len(trees), dtype=np.int32)
    each = [metadata(tree_name, f"{learner.uid}_{number}", {}) for number in numbers]
    owners = numbers.repeat([len(tree) for tree in trees])
    nodes = pa.array([node for tree in trees for node in tree], pa.struct(_NODE_FIELDS))
    by_tree = one_file(treeID=numbers, metadata=each, weights=weights)
    run_concurrently(
        spark,
        lambda: one_file(value=[whole]).text(f"{folder}/metadata"),
        lambda: by_tree.parquet(f"{folder}/treesMetadata"),
        lambda: one_file(treeID=owners, nodeData=nodes).parquet(f"{folder}/data"),
    )
    model = load_ensemble(kind, folder)
    _leaf_index_cache[model] = Leaves(
        _group_nodes_by_tree(owners, nodes.to_pylist()), weights, is_forest
    )
    return model


def get_leaf_index(spark: SparkSession, trees: Model) -> Leaves:
    """The leaves of a boosted model or a forest, read from the JVM at most once."""
    if trees not in _leaf_index_cache:
        nodes = read_node_table(spark, trees).toArrow().sort_by("id")
        by_tree = _group_nodes_by_tree(nodes["treeID"].to_pylist(), nodes.to_pylist())
        is_forest = isinstance(trees, RandomForestClassificationModel)
        _leaf_index_cache[trees] = Leaves(by_tree, trees.treeWeights, is_forest)
    return _leaf_index_cache[trees]


def read_node_table(
    spark: SparkSession, trees: Model, saved_in: str | None = None
) -> DataFrame:
    """A row per node, as Spark saves them. ``saved_in`` may name a saved pipeline of the trees."""
    if saved_in:
        folder = f"{saved_in}/stages/*_{trees.uid}"
    else:
        folder = new_scratch_path(spark, "trees")
        trees.write().save(folder)
    return spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")


def tree_weight(learner: Estimator, number: int) -> float:
    """Spark adds tree 0 at full strength and all others at the learning rate."""
    return learner.getStepSize() if number else 1.0


def _group_nodes_by_tree(
    owners: Sequence[int], nodes: Sequence[dict]
) -> list[list[dict]]:
    trees = [[] for _ in range(max(owners) + 1)]
    for owner, node in zip(owners, nodes):
        trees[owner].append(node)
    return trees


def _serialize_node(number: int, node: Node) -> tuple:
    variance = max(node.squares / node.rows - node.mean**2, 0.0)
    sums = [node.rows, node.total, node.squares]
    children = node.children or (-1, -1)
    return (
        number,
        node.mean,
        variance,
        sums,
        node.rows,
        node.gain,
        *children,
        node.split,
    )
