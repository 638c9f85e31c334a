"""Reproduce Spark ML's random forest sampling, so the same seed produces the same forest."""

import json
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import DataFrame

from latebird.models.spark_trees import build_bins, get_scala_object


def class_count(rows: DataFrame) -> int:
    """Return the number of classes (max label + 1). Raise if labels are not valid class indices."""
    dataset_utils = get_scala_object(rows.sparkSession, "ml.util.DatasetUtils")
    max_classes = getattr(dataset_utils, "getNumClasses$default$3")()
    return dataset_utils.getNumClasses(rows._jdf, "label", max_classes)


class ForestSampler:
    """Reproduces the bins, bootstrap samples and per-node feature subsets of ``estimator``."""

    def __init__(
        self, rows: DataFrame, estimator: RandomForestClassifier, num_classes: int
    ):
        self._spark = rows.sparkSession
        self._jvm = rows.sparkSession._jvm
        self._trees = estimator.getNumTrees()
        self._seed = estimator.getSeed()
        features_field = rows._jdf.schema().apply("features")
        feature_arity = self._ml("util.MetadataUtils").getCategoricalFeatures(
            features_field
        )
        self._points = self._ml("util.DatasetUtils").extractInstances(
            estimator._to_java(), rows._jdf, self._jvm.scala.Option.apply(num_classes)
        )
        tree_estimator = DecisionTreeClassifier(maxBins=estimator.getMaxBins())
        strategy = tree_estimator._to_java().getOldStrategy(feature_arity, num_classes)
        self._layout = self._ml("tree.impl.DecisionTreeMetadata").buildMetadata(
            self._points, strategy, self._trees, estimator.getFeatureSubsetStrategy()
        )
        random_forest = self._ml("tree.impl.RandomForest")
        self._splits = random_forest.findSplits(self._points, self._layout, self._seed)
        self._chance = self._jvm.java.util.Random(self._seed)
        self.bins = build_bins(self._layout, self._splits, feature_arity)
        self.unordered = set(
            filter(self._layout.isUnordered, range(len(self.bins.sizes)))
        )

    def rows(self) -> DataFrame:
        """Return each row's label, weight, bins and per-tree bootstrap counts (``draws``)."""
        binned_rdd = self._ml("tree.impl.TreePoint").convertToTreeRDD(
            self._points, self._splits, self._layout
        )
        bagged_point = self._ml("tree.impl.BaggedPoint")
        default_weight_fn = getattr(bagged_point, "convertToBaggedRDD$default$5")()
        bagged_rdd = bagged_point.convertToBaggedRDD(
            binned_rdd, 1.0, self._trees, True, default_weight_fn, self._seed
        )
        encoders = self._jvm.org.apache.spark.sql.Encoders
        double_encoder = encoders.scalaDouble()
        array_encoder = self._encoder("ArrayEncoder", encoders.scalaInt(), False)
        point_encoder = self._record(
            "TreePoint",
            label=double_encoder,
            binnedFeatures=array_encoder,
            weight=double_encoder,
        )
        bagged_encoder = self._record(
            "BaggedPoint",
            datum=point_encoder,
            subsampleCounts=array_encoder,
            sampleWeight=double_encoder,
        )
        jdf = self._spark._jsparkSession.createDataset(
            bagged_rdd, bagged_encoder
        ).toDF()
        return DataFrame(jdf, self._spark).selectExpr(
            "datum.label",
            "datum.weight",
            "datum.binnedFeatures bins",
            "subsampleCounts draws",
        )

    def candidates(
        self, nodes: Sequence[tuple[int, int]]
    ) -> dict[int, dict[int, list[int]]]:
        """Sample candidate split features for the next level, keyed by tree ID and node ID.

        The next call must list child nodes in the order of this result. That order follows Scala
        map iteration and determines which node receives which feature subset.
        """
        reservoir_sample = get_scala_object(
            self._spark, "util.random.SamplingUtils"
        ).reservoirSampleAndCount
        scala_range = getattr(self._jvm, "scala.collection.immutable.Range$Exclusive")
        features = scala_range(0, len(self.bins.sizes), 1)
        subset_size = self._layout.numFeaturesPerNode()
        int_tag = self._class_tags().Int()
        array_to_string = self._jvm.java.util.Arrays.toString
        feature_subsets = {}
        tree_ids = self._jvm.scala.collection.mutable.HashMap()
        for tree_id, node_id in reversed(nodes):
            sample = reservoir_sample(
                features.iterator(), subset_size, self._chance.nextLong(), int_tag
            )
            feature_subsets.setdefault(tree_id, {})[node_id] = json.loads(
                array_to_string(sample._1())
            )
        for tree_id in feature_subsets:
            tree_ids.update(tree_id, tree_id)
        tree_order = (
            self._jvm.scala.collection.immutable.Map.newBuilder()
            .addAll(tree_ids)
            .result()
        )
        return {
            tree_id: feature_subsets[tree_id]
            for tree_id in json.loads(tree_order.keys().mkString("[", ",", "]"))
        }

    def _ml(self, name: str) -> JavaObject:
        return get_scala_object(self._spark, f"ml.{name}")

    def _class_tags(self) -> JavaObject:
        return getattr(getattr(self._jvm, "scala.reflect.ClassTag$"), "MODULE$")

    def _encoder(self, name: str, *args: object) -> JavaObject:
        outer_class = "org.apache.spark.sql.catalyst.encoders.AgnosticEncoders"
        return getattr(self._jvm, f"{outer_class}${name}")(*args)

    def _record(self, name: str, **field_encoders: JavaObject) -> JavaObject:
        """Build a product encoder that maps the given fields of a Spark tree class to columns."""
        jvm = self._jvm
        scala_none = jvm.scala.Option.empty()
        empty_metadata = jvm.org.apache.spark.sql.types.Metadata.empty()
        fields = [
            self._encoder(
                "EncoderField",
                field_name,
                encoder,
                False,
                empty_metadata,
                scala_none,
                scala_none,
            )
            for field_name, encoder in field_encoders.items()
        ]
        java_class = getattr(
            jvm, f"org.apache.spark.ml.tree.impl.{name}"
        )._java_lang_class
        class_tag = self._class_tags().apply(java_class)
        return self._encoder(
            "ProductEncoder", class_tag, jvm.PythonUtils.toSeq(fields), scala_none
        )
