"""Model inputs and MLlib classifiers over training matrices.

A matrix carries features as a ``map<string, double>``. Feature names contain dots and
differ only in case, which column names cannot carry, so names stay data: a
``FeatureSpace`` (the sorted catalog and each feature's fill value, fitted on training
rows only) turns the maps of a batch of rows into dense arrays and then into vectors. Patient attributes become one-hot categories.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark import StorageLevel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import KEY

CATEGORIES = ["gender", "race", "religion"]
COUNT_PREFIX = "count__"
#: A fit passes over its rows many times; so many keep a task busy longer than it takes to start.
ROWS_PER_TASK = 20_000


@dataclass
class FeatureSpace:
    """Catalog of model features (code-point order) and the value used when one is missing."""
    names: list[str]
    fills: list[float]

    def to_df(self, spark: SparkSession) -> DataFrame:
        rows = [(i, n, f) for i, (n, f) in enumerate(zip(self.names, self.fills))]
        return spark.createDataFrame(rows, "feature_index int, feature string, fill double")

    @staticmethod
    def from_df(df: DataFrame) -> "FeatureSpace":
        rows = sorted(df.collect(), key=lambda r: r["feature_index"])
        return FeatureSpace([r["feature"] for r in rows], [float(r["fill"]) for r in rows])


def feature_catalog(matrix: DataFrame) -> DataFrame:
    """Every feature name present in the matrix, with the number of rows having it."""
    return matrix.select(F.explode(F.map_keys("features")).alias("feature")).groupBy("feature") \
        .agg(F.count(F.lit(1)).alias("n_rows"))


def fit_feature_space(train: DataFrame) -> FeatureSpace:
    """Catalog from training rows; numeric features fill with their training mean, counts with 0."""
    long = train.select(F.explode("features").alias("feature", "value"))
    stats = long.groupBy("feature").agg(F.avg("value").alias("mean")).collect()
    names = sorted(r["feature"] for r in stats)
    means = {r["feature"]: r["mean"] for r in stats}
    fills = [0.0 if n.startswith(COUNT_PREFIX) else float(means[n] if means[n] is not None else 0.0) for n in names]
    return FeatureSpace(names, fills)


def dense_array(space: FeatureSpace, col: str = "features"):
    """The catalog's features as an array; names are looked up for a batch of rows at once."""
    names, fills = space.names, np.array(space.fills, float)

    def fill(keys: pa.Array, values: pa.Array) -> pa.Array:
        out = np.tile(fills, (len(keys), 1))
        row = np.repeat(np.arange(len(keys)), pc.fill_null(keys.value_lengths(), 0).to_numpy(zero_copy_only=False))
        values = values.flatten()
        column = pc.fill_null(pc.index_in(keys.flatten(), value_set=pa.array(names, pa.string())), -1).to_numpy(zero_copy_only=False)
        found = (column >= 0) & values.is_valid().to_numpy(zero_copy_only=False)
        out[row[found], column[found]] = values.to_numpy(zero_copy_only=False)[found]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * len(names), pa.int32()), pa.array(out.ravel()))

    return F.arrow_udf(fill, "array<double>")(F.map_keys(col), F.transform(F.map_values(col), lambda v: v.cast("double")))


def vectorize(df: DataFrame, space: FeatureSpace, out: str = "_num") -> DataFrame:
    """Add the dense feature vector; features outside the catalog are ignored."""
    return df.withColumn(out, array_to_vector(dense_array(space)))


def classifier(algorithm: str, seed: int = 42, **params):
    if algorithm == "logistic_regression":
        return LogisticRegression(maxIter=params.get("maxIter", 50), tol=params.get("tol", 1e-5), regParam=params.get("regParam", 0.01),
                                  elasticNetParam=params.get("elasticNetParam", 0.0))
    if algorithm == "decision_tree":
        return DecisionTreeClassifier(maxDepth=params.get("maxDepth", 5), seed=seed)
    if algorithm == "random_forest":
        return RandomForestClassifier(numTrees=params.get("numTrees", 40), maxDepth=params.get("maxDepth", 6),
                                      seed=seed)
    if algorithm == "gradient_boosting":
        return GBTClassifier(maxIter=params.get("maxIter", 20), maxDepth=params.get("maxDepth", 3),
                             stepSize=params.get("stepSize", 0.1), seed=seed)
    raise ValueError(f"unknown algorithm {algorithm!r}")


def input_pipeline(use_categories: bool = True, use_age: bool = True) -> list:
    """Stages that turn ``_num`` plus attributes into the ``model_input`` vector."""
    stages, cols = [], ["_num"]
    if use_categories:
        stages.append(StringIndexer(inputCols=CATEGORIES, outputCols=[c + "_ix" for c in CATEGORIES],
                                    handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=[c + "_ix" for c in CATEGORIES],
                                    outputCols=[c + "_oh" for c in CATEGORIES], handleInvalid="keep"))
        cols += [c + "_oh" for c in CATEGORIES]
    if use_age:
        cols.append("age_years")
    stages.append(VectorAssembler(inputCols=cols, outputCol="model_input", handleInvalid="error"))
    return stages


@dataclass
class FittedModel:
    space: FeatureSpace
    model: PipelineModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``y_prob`` (probability of label 1), ``probabilities`` and ``y_pred`` (``y_prob > 0.5``)."""
        out = self.model.transform(vectorize(df, self.space))
        p = vector_to_array("probability")
        out = out.withColumn("probabilities", p).withColumn("y_prob", F.col("probabilities")[1])
        return out.withColumn("y_pred", (F.col("y_prob") > 0.5).cast("int"))

    @property
    def selected(self) -> list[int]:
        return list(self.model.stages[-2].getIndices())


def importances(model, n: int) -> list[float]:
    """Absolute coefficients of a linear model, or the importances of a tree model."""
    if hasattr(model, "coefficients"):
        return [abs(float(c)) for c in model.coefficients.toArray()]
    return [float(v) for v in model.featureImportances.toArray()][:n]


def in_few_tasks(kept: DataFrame) -> DataFrame:
    """Persisted rows in as few partitions as their number asks for."""
    return kept.coalesce(1 + kept.count() // ROWS_PER_TASK)


def model_inputs(train: DataFrame, space: FeatureSpace) -> tuple[PipelineModel, DataFrame]:
    """The fitted input transforms, and the persisted training rows as vectors."""
    vec = vectorize(train, space)
    inputs = Pipeline(stages=input_pipeline()).fit(vec)
    return inputs, inputs.transform(vec).select(*KEY, "label", "model_input").persist(StorageLevel.MEMORY_AND_DISK)


def eliminate(x: DataFrame, estimator, indices: list[int], step: int, keep: int) -> tuple[list[int], dict[int, int]]:
    """Recursive feature elimination: refit and drop the ``step`` weakest inputs until ``keep`` remain.

    Returns the kept input indices and, for every input, the number of rounds it survived.
    """
    current = list(indices)
    rounds = {i: 0 for i in indices}
    r = 0
    while len(current) > keep:
        slicer = VectorSlicer(inputCol="model_input", outputCol="selected_input", indices=current)
        m = estimator.copy().setFeaturesCol("selected_input").fit(slicer.transform(x))
        imp = importances(m, len(current))
        drop = min(step, len(current) - keep)
        order = sorted(range(len(current)), key=lambda j: (imp[j], j))
        dropped = {current[j] for j in order[:drop]}
        current = [i for i in current if i not in dropped]
        r += 1
        for i in current:
            rounds[i] = r
    return current, rounds


def fit(train: DataFrame, algorithm, seed: int = 42, space: FeatureSpace | None = None,
        rfe_step: int | None = None, sampler=None, keep: int | None = None, **params) -> FittedModel:
    """Fit on training rows only, in order: input transforms, elimination, resampling, the model."""
    space = space or fit_feature_space(train)
    inputs, kept = model_inputs(train, space)
    x = in_few_tasks(kept)
    first = x.first()
    n_inputs = len(first["model_input"]) if first is not None else 0
    est = classifier(algorithm, seed, **params) if isinstance(algorithm, str) else algorithm
    est = est.copy().setLabelCol("label")
    indices = list(range(n_inputs))
    if rfe_step:
        indices, _ = eliminate(x, est, indices, rfe_step, keep if keep is not None else n_inputs // 2)
    slicer = VectorSlicer(inputCol="model_input", outputCol="selected_input", indices=indices)
    sliced = slicer.transform(x)
    if sampler is not None:
        sliced = sampler(sliced)
    clf = est.copy().setFeaturesCol("selected_input").fit(sliced)
    kept.unpersist()
    return FittedModel(space, PipelineModel(stages=inputs.stages + [slicer, clf]))


def input_names(fitted: FittedModel) -> list[str]:
    """Names of the entries of the model input vector, in order."""
    names = list(fitted.space.names)
    enc = next((s for s in fitted.model.stages if s.__class__.__name__ == "StringIndexerModel"), None)
    if enc is not None:
        for c, labels in zip(CATEGORIES, enc.labelsArray):
            # One slot per seen category plus one for unseen or null values.
            names += [f"{c}={v}" for v in list(labels) + ["__other__"]]
    names.append("age_years")
    return names


def baseline_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    """Feature-blind baseline: every test row gets the training outcome rate."""
    rate = train.agg(F.avg(F.col("label").cast("double")).alias("r")).collect()[0]["r"]
    return test.withColumn("y_prob", F.lit(float(rate) if rate is not None else 0.0)) \
        .withColumn("y_pred", (F.col("y_prob") > 0.5).cast("int"))


def save_model(fitted: FittedModel, path: str) -> None:
    fitted.model.write().overwrite().save(f"{path}/pipeline")
    fitted.space.to_df(SparkSession.getActiveSession()).write.mode("overwrite").parquet(f"{path}/catalog")


def load_model(spark: SparkSession, path: str) -> FittedModel:
    model = PipelineModel.load(f"{path}/pipeline")
    space = FeatureSpace.from_df(spark.read.schema("feature_index int, feature string, fill double")
                                 .parquet(f"{path}/catalog"))
    return FittedModel(space, model)


def test_rows(scored: DataFrame) -> DataFrame:
    return scored.select(*KEY, F.col("label").alias("y_true"), "y_prob", "y_pred")
