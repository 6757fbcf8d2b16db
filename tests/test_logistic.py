import numpy as np
import pytest
from pyspark.ml import classification

from sievefold.dataset import Dataset
from sievefold.models import logistic
from sievefold.models.base import (
    SCORE_SCHEMA,
    BlockScores,
    Trial,
    to_score_batches,
    explode_scores,
)
from sievefold.models.factored import FoldRows
from sievefold.models.logistic import LogisticRegression
from sievefold.models.mllib import SparkClassifier
from sievefold.models.training import Projection, TrainingSet
from sievefold.queries import training as training_queries
from sievefold.queries.tables import load_passenger_dataset
from tests.helpers import assert_rows
from tests.plain_models import (
    fit_logistic,
    dataset_to_pandas,
    predict_logistic_probabilities,
    metric,
    preprocess_features,
)


def test_coefficients_match_reference_solution(spark, tables):
    dataset = load_passenger_dataset(spark, tables).labelled()
    pdf = dataset_to_pandas(dataset)
    weights = fit_logistic(preprocess_features(pdf, pdf, dataset.names), pdf.y)
    accuracy = metric(
        "accuracy", pdf.y, predict_logistic_probabilities(pdf, pdf, dataset.names)
    )
    expected = [
        (term, weight, len(pdf), accuracy)
        for term, weight in zip([*dataset.names, "intercept"], weights, strict=True)
    ]
    assert_rows(
        training_queries.train_logistic(spark, tables), expected, tolerance=1e-7
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("penalty", "c"), [("l2", 0.05), ("l1", 0.05), ("l1", 10.0)])
def test_l1_and_l2_penalties_match_mllib(planted, penalty, c):
    model = LogisticRegression(c=c, penalty=penalty).fit(planted)
    estimator = classification.LogisticRegression(
        regParam=1 / (c * planted.labelled().rows.count()),
        elasticNetParam=float(penalty == "l1"),
        standardization=False,
        tol=1e-12,
    )
    mllib_model = SparkClassifier(estimator).fit(planted)
    assert model.weights == pytest.approx(
        [*mllib_model.fitted.coefficients, mllib_model.fitted.intercept], abs=1e-4
    )
    assert model.importances() == pytest.approx(mllib_model.importances(), abs=1e-4)
    actual_df, expected_df = (
        m.transform(planted.rows).select("id", "probability")
        for m in (model, mllib_model)
    )
    assert_rows(actual_df, expected_df.collect(), tolerance=1e-4)


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_high_dimensional_solver_matches_newton_solver(planted, monkeypatch, penalty):
    learner = LogisticRegression(c=0.1, penalty=penalty)
    newton_model = learner.fit(planted)
    monkeypatch.setattr(logistic, "NEWTON_INPUTS", 2)
    assert learner.fit(planted).weights == pytest.approx(newton_model.weights, abs=1e-4)


def test_converges_with_high_cardinality_categorical_feature(spark):
    df = spark.range(0, 4200, 1, 2).selectExpr(
        "id", "string(id % 2100) AS kind", "int(sin(id * id) > 0.3) AS label"
    )
    dataset = Dataset.describe(df, "id", "label")
    model = LogisticRegression().fit(dataset)
    pdf = dataset_to_pandas(dataset)
    residuals = (
        model.transform(dataset.rows).toPandas().set_index("id").probability - pdf.y
    )
    gradients = residuals.groupby(pdf.kind).sum()
    assert [*-gradients.iloc[1:], 0] == pytest.approx(
        [*model.weights[:-1], residuals.sum()], abs=1e-3
    )


def test_constant_and_empty_features_have_zero_coefficients(planted):
    model = LogisticRegression().fit(planted)
    coefficients = dict(
        model.coefficients(planted.spark, also=planted.numeric().names).collect()
    )
    assert coefficients["flat"] == coefficients["empty"] == 0


def test_batch_fit_matches_separate_fits_at_any_iteration_limit(planted):
    learners = [LogisticRegression(max_iter=limit) for limit in (1, 2, 100, 500)]
    with TrainingSet.whole(planted) as training:
        trials = [learner.trial(training) for learner in learners]
        batch_weights = [
            model.weights for model in LogisticRegression.fit_many(training, trials)
        ]
        separate_weights = [
            LogisticRegression.fit_many(training, [trial])[0].weights
            for trial in trials
        ]
    assert np.allclose(batch_weights, separate_weights)
    assert not np.allclose(batch_weights[0], batch_weights[1])
    assert np.array_equal(batch_weights[2], batch_weights[3])


def test_converges_on_separable_classes(planted):
    separable = planted.with_rows(
        planted.rows.withColumn("label", (planted.rows.signal > 0).cast("int"))
    )
    pdf = dataset_to_pandas(separable)
    expected = fit_logistic(
        preprocess_features(pdf, pdf, separable.names), pdf.y, c=100
    )
    assert LogisticRegression(c=100).fit(separable).weights == pytest.approx(
        expected, abs=1e-6
    )


def test_training_requires_both_classes(planted):
    with pytest.raises(ValueError, match="both classes"):
        LogisticRegression().fit(planted.with_rows(planted.rows.where("label = 1")))
    with pytest.raises(ValueError, match="no row has label 0 or 1"):
        LogisticRegression().fit(planted.with_rows(planted.rows.where("label IS NULL")))


@pytest.mark.parametrize(
    "options",
    [{"c": 0}, {"c": "1"}, {"max_iter": 1.5}, {"penalty": "l3"}, {"solver": "x"}],
)
def test_invalid_options_are_rejected(options):
    with pytest.raises(ValueError):
        LogisticRegression().with_options(**options)


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("options", [{"maxDepth": "deep"}, {"max_depth": 3}])
def test_invalid_mllib_classifier_options_are_rejected(options):
    with pytest.raises(ValueError):
        SparkClassifier(classification.DecisionTreeClassifier()).with_options(**options)


def test_models_on_the_same_split_share_preprocessing_and_match_separate_fits(
    planted, monkeypatch
):
    recorded_panels = []
    build_panels = logistic._panels
    monkeypatch.setattr(
        logistic,
        "_panels",
        lambda models: recorded_panels.append(build_panels(models))
        or recorded_panels[-1],
    )
    with TrainingSet.in_folds(planted, folds=2) as training:
        trials = [
            Trial(
                LogisticRegression(c=c),
                training.statistics.preparation(fold).without(*dropped),
                fold,
            )
            for c in (0.01, 30.0)
            for dropped in (["signal"], [], ["kind"], planted.names)
            for fold in (1, 2)
        ]
        batch_models = LogisticRegression.fit_many(training, trials)
        assert [len(panel.weights) for panel in recorded_panels[0]] == [8, 8]
        for model in batch_models[::5]:
            (separate_model,) = LogisticRegression.fit_many(training, [model.trial])
            assert model.weights == pytest.approx(separate_model.weights, abs=1e-10)


@pytest.mark.parametrize("classes", [1, 2])
def test_exact_scores_are_packed_into_one_row_per_class(spark, classes):
    labels = np.arange(100) % classes
    scores = np.linspace(0, 1, 100)
    (batch,) = to_score_batches([BlockScores(7, "valid", labels, scores)], exact=True)
    assert len(batch) == 2
    expected = [
        (7, "valid", *pair, 1)
        for pair in zip(labels.tolist(), scores.tolist(), strict=True)
    ]
    assert_rows(
        explode_scores(spark.createDataFrame(batch.to_pylist(), SCORE_SCHEMA)),
        expected,
        tolerance=0,
    )


def test_one_hot_features_are_cached_compactly_and_losslessly(spark):
    df = spark.range(3000).selectExpr(
        "id", "string(pmod(hash(id), 90)) AS kind", "id % 2 AS label"
    )
    with TrainingSet.whole(Dataset.describe(df, "id", "label")) as training:
        cached = training.blocks
        uncached = training.uncached_blocks()
        assert cached.rows.toArrow().nbytes < uncached.rows.toArrow().nbytes / 10
        checksums = [
            blocks.sum(lambda block: block["key"] % 997 @ block["values"], 89, 100)
            for blocks in (cached, uncached)
        ]
    assert checksums[0].all()
    assert np.array_equal(*checksums)


@pytest.mark.parametrize("terms", [20, 200])
def test_row_width_is_independent_of_vocabulary_size_and_derivatives_are_exact(terms):
    rng = np.random.default_rng(1)
    values = np.hstack(
        [rng.normal(size=(9000, 4)), np.eye(terms)[rng.integers(terms, size=9000)]]
    )
    values[::7, 1] = values[::11, 4:] = np.nan
    labels = rng.integers(2, size=9000)
    columns = rng.permutation(terms + 4)[2:]
    rows = FoldRows.unpacked(
        *FoldRows.of(1, labels, values).packed().to_pylist()[0].values()
    )
    assert rows.values.shape == (4, 9000)

    projection = Projection(columns, *rng.uniform(0.5, 1.5, (3, len(columns))))
    model_weights = rng.normal(size=(2, len(columns) + 1)) / 10
    (panel,) = logistic._panels(
        [(projection, None, weights) for weights in model_weights]
    )
    design, expected = projection.design(values.T), []
    for margin in model_weights @ design:
        probability = 1 / (1 + np.exp(-margin))
        loss = np.logaddexp(0, margin).sum() - labels @ margin
        hessian = design * probability * (1 - probability) @ design.T
        expected.append([loss, *design @ (probability - labels), *hessian[panel.pairs]])
    for representation in (rows, rows.expanded()):
        assert np.allclose(
            logistic._compute_derivatives(representation, panel),
            expected,
            rtol=1e-10,
            atol=1e-9,
        )
