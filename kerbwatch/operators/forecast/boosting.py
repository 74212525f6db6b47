"""Gradient-boosted tree (GBT) model for forecasting hourly violation counts."""

import math
from dataclasses import asdict, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.errors import MissingInputError
from kerbwatch.operators.forecast.features import FEATURES
from kerbwatch.operators.forecast.panel import SLOT_KEYS
from kerbwatch.operators.ranking import get_top_k_rows
from kerbwatch.sources import files
from kerbwatch.sources.scratch import get_checkpoint_folder, make_scratch_folder

_ROWS_PER_TASK = 100_000
_MAX_TASKS = 4_000


@dataclass(frozen=True)
class BoostingSettings:
    """GBT hyperparameters, saved with every model.

    :param trees: the maximum number of trees.
    :param validation_share: the fraction of training rows held out for early stopping. If 0, all
        rows are used for training and early stopping is disabled.
    :param min_improvement: training stops at the first tree that reduces the squared error on the
        validation set by less than this fraction.
    """

    trees: int = 800
    depth: int = 7
    learning_rate: float = 0.03
    row_share: float = 0.8
    feature_share: float = 0.7
    min_rows_per_leaf: int = 5
    bins: int = 64
    seed: int = 42
    validation_share: float = 0.15
    min_improvement: float = 1e-4


def _assemble_features(df: DataFrame, feature_cols: tuple[str, ...]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


@dataclass(frozen=True)
class Forecaster:
    """A fitted GBT model with its hyperparameters and feature order.

    :param trees: the fitted model, or None if the training set was empty.
    :param folder: the directory the model was loaded from, if any.
    """

    trees: GBTRegressionModel | None
    settings: BoostingSettings
    features: tuple[str, ...] = FEATURES
    folder: str | None = None

    @property
    def trees_grown(self) -> int:
        """The number of fitted trees, which may be below the maximum due to early stopping."""
        return 0 if self.trees is None else self.trees.getNumTrees

    @classmethod
    def fit(cls, train_df: DataFrame, settings: BoostingSettings) -> "Forecaster":
        """Fit a model to ``violations`` with squared-error loss on materialized training data."""
        hash_fraction = (
            F.xxhash64(F.lit("validation"), *SLOT_KEYS, F.lit(settings.seed)) / 2.0**64
            + 0.5
        )
        df = train_df.withColumn("held_back", hash_fraction < settings.validation_share)
        row_count, validation_count = df.agg(
            F.count("*"), F.count_if("held_back")
        ).first()
        if row_count == 0:
            return cls(None, settings)
        if settings.validation_share and validation_count in (0, row_count):
            # Too few rows to split, so use every row for both training and validation.
            df = df.withColumn("held_back", F.explode(F.lit([False, True])))
        # MLlib samples per partition, so partition and sort by key to make training reproducible.
        num_partitions = min(math.ceil(row_count / _ROWS_PER_TASK), _MAX_TASKS)
        df = df.repartition(num_partitions, *SLOT_KEYS).sortWithinPartitions(*SLOT_KEYS)
        get_checkpoint_folder(train_df.sparkSession)
        regressor = GBTRegressor(
            labelCol="violations",
            lossType="squared",
            maxIter=settings.trees,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            subsamplingRate=settings.row_share,
            featureSubsetStrategy=str(float(settings.feature_share)),
            minInstancesPerNode=settings.min_rows_per_leaf,
            maxBins=settings.bins,
            seed=settings.seed,
            validationTol=settings.min_improvement,
        )
        if settings.validation_share:
            regressor.setValidationIndicatorCol("held_back")
        # Checkpoint to truncate the lineage: MLlib runs a job per level of every tree and would
        # otherwise serialize the full plan with each one.
        assembled_df = _assemble_features(df, FEATURES).select(
            "features", "violations", "held_back"
        )
        return cls(
            regressor.fit(assembled_df.withMetadata("features", {}).checkpoint()),
            settings,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its metadata, overwriting any existing model."""
        if self.trees is not None:
            self.trees.write().overwrite().save(files.join(folder, "trees"))
        metadata = {
            "trees_grown": self.trees_grown,
            "features": self.features,
            "settings": asdict(self.settings),
        }
        files.write_json(spark, files.join(folder, "model.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forecaster":
        """Load a model written by :meth:`save`."""
        metadata = files.read_json(spark, files.join(folder, "model.json"))
        if metadata is None:
            raise MissingInputError(
                f"No forecast model is saved in {folder}; train one first"
            )
        trees_folder = files.join(folder, "trees")
        model = (
            GBTRegressionModel.load(trees_folder) if metadata["trees_grown"] else None
        )
        return cls(
            model,
            BoostingSettings(**metadata["settings"]),
            tuple(metadata["features"]),
            folder,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the raw ``prediction``, which may be negative and is null if no model was fitted."""
        if self.trees is None:
            return df.withColumn("prediction", F.lit(None).cast("double"))
        scored_df = self.trees.transform(_assemble_features(df, self.features))
        return scored_df.select(*df.columns, "prediction")

    def predict_counts(self, slots: DataFrame) -> DataFrame:
        """Add whole, non-negative ``predicted_violations``; the hour's mean without trees."""
        count = F.rint(F.greatest(F.coalesce("prediction", "jh_avg"), F.lit(0.0))).cast(
            "long"
        )
        return self.score(slots).select(
            *slots.columns, count.alias("predicted_violations")
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by their fraction of the total error reduction across all splits."""
        gains = (
            self.error_reductions(spark).groupBy("feature").sum("reduction").collect()
        )
        gain_by_feature = dict(gains)
        total_gain = math.fsum(reduction for _, reduction in gains)
        normalised_gains = [
            gain_by_feature.get(name, 0.0) / (total_gain or 1.0)
            for name in self.features
        ]
        importance_map = F.map_from_arrays(
            F.lit(list(self.features)), F.lit(normalised_gains)
        )
        importance_df = spark.range(1).select(
            F.explode(importance_map).alias("feature", "importance")
        )
        return get_top_k_rows(
            importance_df, [F.desc("importance"), "feature"], len(self.features)
        )

    def error_reductions(self, spark: SparkSession) -> DataFrame:
        """Return the ``tree``, ``feature`` and squared-error ``reduction`` of each split.

        MLlib's built-in importances weight all trees equally. However, only the first tree has
        full weight. Each later tree is fitted to twice the residuals and scaled by the learning
        rate r, so it contributes only r(1 - r) of its gain.
        """
        if self.trees is None:
            return spark.createDataFrame(
                [], "tree int, feature string, reduction double"
            )
        folder = self.folder
        if folder is None:
            self.save(spark, folder := make_scratch_folder(spark, "model"))
        nodes = spark.read.parquet(files.join(folder, "trees", "data"))
        node = F.col("nodeData")
        learning_rate = self.settings.learning_rate
        gain_weight = F.when(F.col("treeID") == 0, 1.0).otherwise(
            learning_rate * (1 - learning_rate)
        )
        return nodes.filter(node["leftChild"] >= 0).select(
            F.col("treeID").alias("tree"),
            F.lit(list(self.features))[node["split"]["featureIndex"]].alias("feature"),
            (node["gain"] * node["rawCount"] * gain_weight).alias("reduction"),
        )
