"""Feature preprocessing stages for `pyspark.ml` pipelines, covering cases that MLlib's stages do not.

Each stage overwrites its feature columns. MLlib's imputer only approximates the median, its min-max
scaler maps constant features to 0.5, and its target encoder requires indexed categories.
"""

from abc import abstractmethod
from collections import defaultdict
from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievefold.dataset import Dataset
from sievefold.functions.columns import column, constant_array, string_array
from sievefold.operators.encoding import MAX_LEVELS, TOO_MANY_LEVELS_MESSAGE
from sievefold.operators.quantiles import exact_medians
from sievefold.session import collect_at_most

# Output column in which a preprocessor stores each row's feature vector.
INPUTS = "inputs"


class ExpressionTransformer(Transformer):
    """Transformer that adds or replaces columns using the given expressions."""

    def __init__(self, columns: Mapping[str, Column]) -> None:
        super().__init__()
        self.columns = dict(columns)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(self.columns)


class FeatureStage(Estimator):
    """Base estimator that fits feature expressions. `roles` supplies column roles only; its rows are ignored."""

    def __init__(self, roles: Dataset) -> None:
        super().__init__()
        self.roles = roles

    def _fit(self, dataset: DataFrame) -> ExpressionTransformer:
        return ExpressionTransformer(self.learn(self.roles.with_rows(dataset)))

    @abstractmethod
    def learn(self, training: Dataset) -> dict[str, Column]:
        """Return the replacement expression for each feature column that the stage transforms."""


class MedianImputer(FeatureStage):
    """Imputes missing numeric values with the exact median, or with zero if the feature has no values."""

    def learn(self, training: Dataset) -> dict[str, Column]:
        medians = exact_medians(training)
        return {
            feature.column: F.coalesce(
                column(feature.column).cast("double"),
                F.lit(medians.get(feature.name, 0.0)),
            )
            for feature in training.numeric().features
        }


class RangeScaler(FeatureStage):
    """Min-max scales numeric features by their training range, without clipping. Constant features become 0."""

    def learn(self, training: Dataset) -> dict[str, Column]:
        numeric = training.numeric()
        scaled = {feature.column: F.lit(0.0) for feature in numeric.features}
        for position, low, high in (
            numeric.cells()
            .groupBy("position")
            .agg(F.min("value"), F.max("value"))
            .collect()
        ):
            if low != high:
                name = numeric.features[position].column
                scaled[name] = (column(name).cast("double") - low) / (high - low)
        return scaled


class TargetMeanEncoder(FeatureStage):
    """Encodes each category, including null, as its mean training label. Unseen categories get the global mean."""

    def learn(self, training: Dataset) -> dict[str, Column]:
        text = training.text()
        (global_mean,) = training.rows.agg(F.avg(training.outcome())).first()
        cells = text.cells(training.outcome().alias("outcome"), element_type="string")
        means_df = cells.groupBy("position", "value").avg("outcome")
        means = defaultdict(dict)
        for position, level, mean in collect_at_most(
            means_df, MAX_LEVELS, TOO_MANY_LEVELS_MESSAGE
        ):
            means[position][level] = mean

        def encode(value: Column, level_means: dict[str | None, float]) -> Column:
            null_mean = level_means.pop(None, global_mean)
            mean_array = constant_array(
                [f"{mean!r}D" for mean in level_means.values()], "double"
            )
            lookup = F.map_from_arrays(string_array(level_means), mean_array)
            return F.when(value.isNull(), null_mean).otherwise(
                F.coalesce(F.try_element_at(lookup, value), F.lit(global_mean))
            )

        return {
            f.column: encode(column(f.column), means[position])
            for position, f in enumerate(text.features)
        }


def unit_range_pipeline(roles: Dataset) -> Pipeline:
    """Build a pipeline that imputes and min-max scales numeric features and target-encodes text features.

    The output vector has one element per feature, in feature order.
    """
    assembler = ExpressionTransformer({INPUTS: roles.vector()})
    return Pipeline(
        stages=[
            MedianImputer(roles),
            RangeScaler(roles),
            TargetMeanEncoder(roles),
            assembler,
        ]
    )
