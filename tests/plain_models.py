"""Simple, unoptimized pandas reference implementations used to verify the models and metrics."""

import numpy as np
import pandas as pd

from sievefold.dataset import Dataset
from sievefold.operators.splits import stratified_fold


def dataset_to_pandas(dataset: Dataset, **extra_columns) -> pd.DataFrame:
    """Convert the dataset to pandas, renaming feature columns to their feature names and the label to `y`."""
    pdf = (
        dataset.table()
        .withColumns(extra_columns)
        .toPandas()
        .set_index(dataset.id)
        .sort_index()
    )
    return pdf.rename(
        columns={dataset.label: "y"} | {f.column: f.name for f in dataset.features}
    )


def to_pandas_with_folds(dataset: Dataset, **split_kwargs) -> pd.DataFrame:
    """Convert the labelled rows to pandas, with the same `fold` assignment that the jobs use."""
    return dataset_to_pandas(
        dataset.labelled(), fold=stratified_fold(dataset, **split_kwargs)
    )


def preprocess_features(
    train_pdf: pd.DataFrame, pdf: pd.DataFrame, features: list[str]
) -> np.ndarray:
    """Impute, standardize and one-hot encode `pdf` using statistics from `train_pdf`."""
    numeric_columns, indicator_columns = [], []
    for name in features:
        non_null = train_pdf[name].dropna()
        if non_null.empty:
            continue
        if non_null.dtype == object:
            imputed = pdf[name].where(pdf[name].notna(), non_null.mode().min())
            indicator_columns += [
                imputed == level for level in sorted(set(non_null))[1:]
            ]
        else:
            scale = (
                train_pdf[name].fillna(non_null.mean()).std(ddof=0)
                if non_null.nunique() > 1
                else 1
            )
            numeric_columns.append(
                (pdf[name].fillna(non_null.mean()) - non_null.mean()) / scale
            )
    return (
        np.array([*numeric_columns, *indicator_columns], float).reshape(-1, len(pdf)).T
    )


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, c: float = 1.0) -> np.ndarray:
    """Return the coefficients and intercept, fitted by L2-regularized iteratively reweighted least squares."""
    design = np.column_stack([inputs, np.ones(len(inputs))])
    l2_penalty = np.diag([1 / c] * inputs.shape[1] + [0])
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        margin = design @ weights
        probability = 1 / (1 + np.exp(-margin))
        variance = probability * (1 - probability)
        rhs = design.T @ (variance * margin + np.asarray(labels, float) - probability)
        weights = np.linalg.solve(
            design.T @ (design * variance[:, None]) + l2_penalty, rhs
        )
    return weights


def predict_logistic_probabilities(
    train_pdf: pd.DataFrame, pdf: pd.DataFrame, features: list[str], c: float = 1.0
) -> pd.Series:
    """Fit on the labelled rows of `train_pdf` and return predicted probabilities for `pdf`."""
    train_pdf = train_pdf[train_pdf.y.isin([0, 1])]
    weights = fit_logistic(
        preprocess_features(train_pdf, train_pdf, features), train_pdf.y, c
    )
    margin = preprocess_features(train_pdf, pdf, features) @ weights[:-1] + weights[-1]
    return pd.Series(1 / (1 + np.exp(-margin)), pdf.index)


def metric(name: str, labels, scores) -> float:
    """Compute the named metric. ROC AUC is computed by comparing all positive-negative pairs."""
    labels = np.asarray(labels) == 1
    scores = np.asarray(scores)
    if name == "roc_auc":
        return float(
            (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
        )
    predictions = scores > 0.5
    true_positives = (predictions & labels).sum()
    return {
        "log_loss": -np.log(
            np.maximum(np.where(labels, scores, 1 - scores), 1e-15)
        ).mean(),
        "brier": ((scores - labels * 1.0) ** 2).mean(),
        "balanced_accuracy": (
            predictions[labels].mean() + 1 - predictions[~labels].mean()
        )
        / 2,
        "accuracy": (predictions == labels).mean(),
        "precision": true_positives / max(predictions.sum(), 1),
        "recall": true_positives / max(labels.sum(), 1),
        "f1": 2 * true_positives / max(predictions.sum() + labels.sum(), 1),
    }[name]


def fold_scores(
    pdf: pd.DataFrame,
    features: list[str],
    metric_name: str = "accuracy",
    c: float = 1.0,
    valid: bool = True,
) -> list[float]:
    """Score the logistic model on each fold's validation split, or its training split if `valid` is false."""
    scores = []
    for fold in sorted(set(pdf.fold)):
        eval_pdf = pdf[(pdf.fold == fold) == valid]
        scores.append(
            metric(
                metric_name,
                eval_pdf.y,
                predict_logistic_probabilities(
                    pdf[pdf.fold != fold], eval_pdf, features, c
                ),
            )
        )
    return scores
