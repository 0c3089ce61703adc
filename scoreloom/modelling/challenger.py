"""Random forest challenger trained on all users, to benchmark how much signal the six additive scorecards miss."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    octet_length,
)

from scoreloom.modelling.training import training_set
from scoreloom.monitoring.cards import compute_auc_and_ks
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.scoring.inputs import (
    LABEL,
    ROUTING_INPUTS,
    feature_fields,
    is_labelled,
    label_counts,
    get_numeric_feature_names,
)

# Inputs are clipped to this magnitude. Missing values are imputed below that range so a tree can split them off.
INPUT_LIMIT = 1e30

# Prior weight, in rows, for smoothing each categorical level's default rate towards the overall rate.
LEVEL_PRIOR_ROWS = 20

FOREST_PARAMS = {
    "numTrees": 40,
    "maxDepth": 7,
    "minInstancesPerNode": 30,
    "subsamplingRate": 0.7,
    "seed": 7,
}


@dataclass(frozen=True)
class Challenger:
    """A random forest and the target encoding (default rate per level) of its categorical features.

    The encoding is kept as a DataFrame to support any cardinality. Null is treated as a separate level.
    """

    level_rates: DataFrame
    forest: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        return cls(
            spark.read.parquet(f"{path}/level_rates"),
            PipelineModel.load(f"{path}/forest"),
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.level_rates.write.parquet(f"{path}/level_rates")
        self.forest.save(f"{path}/forest")

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `default_probability` to raw feature rows, handling nulls and unseen levels."""
        predictions = self.forest.transform(
            _apply_target_encoding(df, self.level_rates)
        )
        return predictions.select(*df.columns, "default_probability")


def train_challenger(labelled: DataFrame) -> Challenger:
    """Fit a challenger to labelled feature rows.

    The forest regresses the 0/1 label, so a prediction is an average of observed default rates. If there
    are no labelled rows, the model predicts a constant 0.5.
    """
    row_count, overall_rate = labelled.agg(count("*"), avg(LABEL)).first()
    level_rates = broadcast_if_small(
        _fit_target_encoding(labelled, overall_rate or 0.0), 48 + octet_length("_level")
    )
    if not row_count:
        constant_model = SQLTransformer(
            statement="SELECT *, 0.5D AS default_probability FROM __THIS__"
        )
        return Challenger(level_rates, PipelineModel([constant_model]))
    encoded = _apply_target_encoding(labelled, level_rates)
    feature_pipeline = _build_feature_pipeline(encoded)
    with training_set(feature_pipeline.transform(encoded), row_count) as train_df:
        forest = RandomForestRegressor(
            labelCol=LABEL, predictionCol="default_probability", **FOREST_PARAMS
        ).fit(train_df)
    return Challenger(level_rates, PipelineModel([*feature_pipeline.stages, forest]))


def compare_with_cards(predictions: DataFrame) -> DataFrame:
    """Compute AUC and KS on labelled rows for the challenger's `default_probability` and the scorecards' `score`."""
    model_scores = [
        (-col("default_probability")).alias("challenger"),
        col("score").cast("double").alias("scorecards"),
    ]
    counts = (
        predictions.filter(is_labelled())
        .select(LABEL, *model_scores)
        .unpivot(LABEL, None, "model", "score")
        .filter(isnotnull("score"))
        .groupBy("model", "score")
        .agg(*label_counts())
    )
    return compute_auc_and_ks(counts, ["model"])


def _level_keys(df: DataFrame) -> dict[str, Column]:
    """Build a non-null join key from each categorical feature's name and value."""
    categorical_cols = (
        field.name
        for field in feature_fields(df)
        if field.name not in get_numeric_feature_names(df)
    )
    return {name: concat_ws("=", lit(name), name) for name in categorical_cols}


def _fit_target_encoding(labelled: DataFrame, overall_rate: float) -> DataFrame:
    levels = explode(array(*_level_keys(labelled).values()).cast("array<string>"))
    rate = (F.sum(LABEL) + LEVEL_PRIOR_ROWS * overall_rate) / (
        count("*") + LEVEL_PRIOR_ROWS
    )
    return (
        labelled.select(LABEL, levels.alias("_level"))
        .groupBy("_level")
        .agg(rate.alias("rate"))
    )


def _apply_target_encoding(df: DataFrame, level_rates: DataFrame) -> DataFrame:
    for name, level_key in _level_keys(df).items():
        rates = level_rates.withColumnRenamed("rate", f"{name}_rate")
        df = (
            df.withColumn("_level", level_key)
            .join(rates, "_level", "left")
            .drop("_level")
        )
    return df


def _build_feature_pipeline(encoded: DataFrame) -> PipelineModel:
    """Build a pipeline that clips, imputes and assembles the numeric columns into the `features` vector."""
    numeric_cols = [*get_numeric_feature_names(encoded), *ROUTING_INPUTS]

    def clip_and_impute(name: str) -> str:
        clipped = f"least(greatest({name}, {-INPUT_LIMIT}), {INPUT_LIMIT})"
        return f"IF({name} IS NULL OR isnan({name}), {-2 * INPUT_LIMIT}, {clipped}) AS {name}_input"

    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {', '.join(map(clip_and_impute, numeric_cols))} FROM __THIS__"
            ),
            VectorAssembler(
                inputCols=[f"{name}_input" for name in numeric_cols],
                outputCol="features",
            ),
        ]
    )
