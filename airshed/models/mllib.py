"""Adapt any `pyspark.ml` regressor to the learner interface."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, least, lit, when

from airshed.models.base import PREDICTION
from airshed.workspace import materialize, new_scratch_dir, get_shared_root

# Every task emits a full set of histograms per pass, so it needs enough rows to amortize that cost.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 2_000_000
# The guide tree only provides a sort key and is not part of any model, so a sample is sufficient.
GUIDE_ROWS = 100_000

_FEATURES_COL = "_features"
_LEAF_COL = "_leaf"


@dataclass(frozen=True)
class MLlibModel:
    """A fitted regressor whose predictions are clipped to `limits`, if set.

    `train_rmse` is a boosted model's training error after each iteration.
    """

    features: tuple[str, ...]
    n_train: int
    fitted: Transformer | None = None
    limits: tuple[float, ...] = ()
    train_rmse: tuple[float, ...] = ()

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        if self.fitted is None:
            return df.withColumn(output_col, lit(None).cast("double"))
        vectors = _assemble_features(df, self.features)
        scored_df = self.fitted.transform(
            vectors, {self.fitted.predictionCol: output_col}
        ).drop(_FEATURES_COL)
        prediction = col(output_col)
        if self.limits:
            prediction = least(
                greatest(prediction, lit(self.limits[0])), lit(self.limits[1])
            )
        has_features = expr(
            " AND ".join(f"`{feature}` IS NOT NULL" for feature in self.features)
        )
        return scored_df.withColumn(output_col, when(has_features, prediction))


@dataclass(frozen=True)
class TrainingSet:
    """Feature vectors and targets with deterministic partitioning and sort order.

    The layout depends only on the data and the core count. MLlib samples by row position, so this
    makes fits reproducible and gives a recomputed partition the same sample as the lost one. Each
    read of `vectors` triggers a full shuffle, whereas `targets` is one unordered, materialized
    column.
    """

    vectors: DataFrame
    targets: DataFrame
    features: tuple[str, ...]
    target: str
    n_rows: int

    @classmethod
    def of(
        cls, train: DataFrame, features: Sequence[str], target: str
    ) -> "TrainingSet":
        materialized = materialize(train.select(*features, target))
        n_cores = train.sparkSession.sparkContext.defaultParallelism
        n_usable_cores = min(materialized.n_rows // MIN_ROWS_PER_TASK, n_cores)
        n_partitions = max(n_usable_cores, materialized.n_rows // MAX_ROWS_PER_TASK, 1)
        if n_partitions > n_cores:
            # Each pass waits for its last wave of tasks, so round up to keep every core busy.
            n_partitions += -n_partitions % n_cores
        columns = materialized.rows.columns
        partitioned_df = materialized.rows.repartition(
            n_partitions, *columns
        ).sortWithinPartitions(*columns)
        vectors = _assemble_features(partitioned_df, features)
        targets = materialized.rows.select(target)
        return cls(vectors, targets, tuple(features), target, materialized.n_rows)

    def fit(self, regressor: Estimator) -> MLlibModel:
        if self.n_rows == 0:
            return MLlibModel(self.features, 0)
        # Iterative learners truncate their lineage only if a checkpoint directory is set.
        spark = self.vectors.sparkSession
        shared_root = get_shared_root(spark)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(shared_root)
        params = {regressor.featuresCol: _FEATURES_COL, regressor.labelCol: self.target}
        return MLlibModel(
            self.features, self.n_rows, regressor.fit(self.vectors, params)
        )

    @contextmanager
    def grouped(self) -> Iterator["TrainingSet"]:
        """Yield a copy cached for repeated fits and sorted within partitions by guide tree leaf.

        Adjacent rows then tend to reach the same nodes in other trees too, so the histograms that
        a task is updating stay in the CPU cache.
        """
        sample_df = self.vectors.sample(min(GUIDE_ROWS / self.n_rows, 1.0), seed=0)
        regressor = DecisionTreeRegressor(
            maxDepth=10, maxBins=256, leafCol=_LEAF_COL, seed=0
        )
        guide_tree = (
            TrainingSet.of(sample_df, self.features, self.target).fit(regressor).fitted
        )
        columns = [_LEAF_COL, _FEATURES_COL, self.target]
        sorted_df = (
            guide_tree.transform(self.vectors)
            .select(*columns)
            .sortWithinPartitions(*columns)
        )
        vectors = sorted_df.drop(_LEAF_COL).persist()
        try:
            yield replace(self, vectors=vectors)
        finally:
            vectors.unpersist()


@dataclass(frozen=True)
class MLlibLearner:
    """Learner wrapping an MLlib regressor, e.g. `MLlibLearner(DecisionTreeRegressor(maxDepth=12))`."""

    regressor: Estimator

    def fit(self, train: DataFrame, features: Sequence[str], target: str) -> MLlibModel:
        return TrainingSet.of(train, features, target).fit(self.regressor)


def tree_nodes(model: MLWritable) -> DataFrame:
    """Save a tree or tree ensemble to a scratch directory and read back its node table."""
    spark = SparkSession.active()
    path = new_scratch_dir(spark)
    model.save(path)
    return spark.read.parquet(f"{path}/data")


def truncate_boosted_model(
    model: GBTRegressionModel, n_trees: int
) -> GBTRegressionModel:
    """Return a model with the first `n_trees` trees. Only the JVM class can be built from trees."""
    java_model = model._java_obj
    jvm = SparkSession.active().sparkContext._jvm
    truncated = jvm.org.apache.spark.ml.regression.GBTRegressionModel(
        model.uid,
        java_model.trees()[:n_trees],
        java_model.treeWeights()[:n_trees],
        model.numFeatures,
    )
    return GBTRegressionModel(truncated).copy(
        model.extractParamMap({model.maxIter: n_trees})
    )


def merge_forests(
    forests: Sequence[RandomForestRegressionModel], seed: int
) -> RandomForestRegressionModel:
    """Merge `forests` into one model. `seed` is the base seed their own seeds were derived from."""
    first = forests[0]
    sc = SparkSession.active().sparkContext
    regression = sc._jvm.org.apache.spark.ml.regression
    trees = [tree for forest in forests for tree in forest._java_obj.trees()]
    java_trees = sc._gateway.new_array(
        regression.DecisionTreeRegressionModel, len(trees)
    )
    for index, tree in enumerate(trees):
        java_trees[index] = tree
    merged = regression.RandomForestRegressionModel(
        first.uid, java_trees, first.numFeatures
    )
    params = first.extractParamMap({first.numTrees: len(trees), first.seed: seed})
    return RandomForestRegressionModel(merged).copy(params)


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    assembler = VectorAssembler(
        inputCols=list(features), outputCol=_FEATURES_COL, handleInvalid="keep"
    )
    return assembler.transform(df)
