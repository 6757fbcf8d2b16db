"""The command line: read the inputs, run one job, write its tables and show their first rows."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sievefold.dataset import Dataset, parse_names
from sievefold.distributions import LogUniform, Uniform
from sievefold.evaluation.importance import DEFAULT_SHUFFLES
from sievefold.evaluation.search import RANDOM_CANDIDATES, SEARCH_TYPES
from sievefold.models.base import Learner, SearchSpace
from sievefold.models.persistence import LEARNERS, save_model
from sievefold.models.softmax import DEFAULT_EPOCHS
from sievefold.operators.audit import AuditThresholds
from sievefold.operators.curves import METRICS
from sievefold.operators.encoding import dummy_encode
from sievefold.operators.metrics import BALANCED_ACCURACY, BRIER, LOG_LOSS, Metric
from sievefold.options import (
    DEFAULT_FOLDS,
    DEFAULT_SEED,
    DEFAULT_THRESHOLD,
    validate_choice,
)
from sievefold.plans import digits, explanation, exploration, modelling, submission
from sievefold.plans.manifest import (
    DEFAULT_EXCLUSIONS,
    ID,
    ManifestRecipe,
    read_manifest_csv,
)
from sievefold.plans.report import Report
from sievefold.session import build_session
from sievefold.sources.headed_csv import read_inferred_csv

MAX_DISPLAY_ROWS = 20
METRICS_BY_NAME = {
    str(metric): metric for metric in (*METRICS, LOG_LOSS, BRIER, BALANCED_ACCURACY)
}
DISTRIBUTIONS = {"uniform": Uniform, "log_uniform": LogUniform}
SPACE_HELP = 'narrow, default, wide, or JSON such as {"penalty": ["l1", "l2"], "c": {"log_uniform": [0.01, 10]}}'


@dataclass
class Inputs:
    """The data and the learner that a command line describes.

    With `--id` and `--label` the data is any table of ready-made features; without them it is a
    passenger manifest, from which the features are derived.
    """

    spark: SparkSession
    args: argparse.Namespace

    @property
    def is_manifest(self) -> bool:
        return self.args.id is None

    @cached_property
    def training(self) -> DataFrame:
        return self._read(self.args.data, "training")

    @cached_property
    def scoring(self) -> DataFrame | None:
        return (
            self._read(self.args.scoring_data, "scoring")
            if self.args.scoring_data
            else None
        )

    @property
    def recipe(self) -> ManifestRecipe:
        exclude = DEFAULT_EXCLUSIONS if self.args.exclude is None else self.args.exclude
        return ManifestRecipe(
            self.args.wide, exclude, "line_id" if self.args.format == "csv" else ID
        )

    @property
    def dataset(self) -> Dataset:
        return (
            self.recipe.fit_transform(self.training)
            if self.is_manifest
            else self.describe(self.training)
        )

    @property
    def learner(self) -> Learner:
        return (
            LEARNERS[self.args.model]()
            .with_seed(self.args.seed)
            .with_options(**dict(self.args.option))
        )

    def describe(self, rows: DataFrame) -> Dataset:
        """Give a table of ready-made features the roles named on the command line."""
        args = self.args
        return Dataset.describe(
            rows,
            args.id,
            args.label,
            args.columns,
            args.exclude or (),
            args.categorical,
        )

    def _read(self, path: str, name: str) -> DataFrame:
        if self.args.format == "parquet":
            return self.spark.read.parquet(path)
        if not self.is_manifest:
            return read_inferred_csv(self.spark, path)
        return read_manifest_csv(
            self.spark, path, f"{self.args.output}/quarantine/{name}"
        )


def inspect(inputs: Inputs) -> Report:
    """Describe shape, gaps and class balance."""
    if inputs.is_manifest:
        return exploration.inspect_manifests(
            inputs.training, inputs.scoring, inputs.recipe
        )
    return exploration.inspect(inputs.dataset)


def correlate(inputs: Inputs) -> Report:
    """Correlate all features and rank the strong pairs."""
    return exploration.correlate(dummy_encode(inputs.dataset))


def suggest_features(inputs: Inputs) -> Report:
    """Audit the features and say which to drop."""
    limits = {
        f.name: getattr(inputs.args, f"{f.name}_threshold")
        for f in fields(AuditThresholds)
    }
    return exploration.suggest_features(inputs.dataset, AuditThresholds(**limits))


def train(inputs: Inputs) -> Report:
    """Fit a model on all labelled rows."""
    return modelling.train(inputs.dataset, inputs.learner)


def cross_validate(inputs: Inputs) -> Report:
    """Set training against validation scores on stratified folds."""
    args = inputs.args
    return modelling.cross_validate(
        inputs.dataset,
        inputs.learner,
        args.folds,
        args.metrics,
        args.seed,
        args.threshold,
        args.find_threshold,
    )


def search(inputs: Inputs) -> Report:
    """Tune a model's options and refit the winner."""
    args = inputs.args
    return modelling.search(
        inputs.dataset,
        inputs.learner,
        args.space,
        args.type,
        args.draws,
        args.folds,
        args.metric,
        args.seed,
    )


def shuffle_importance(inputs: Inputs) -> Report:
    """Rank features by the holdout accuracy lost when each is shuffled."""
    return explanation.rank_by_shuffling(
        inputs.dataset, inputs.learner, inputs.args.repeats, inputs.args.seed
    )


def drop_importance(inputs: Inputs) -> Report:
    """Rank features by the cross-validated accuracy lost without each."""
    args = inputs.args
    return explanation.rank_by_dropping(
        inputs.dataset, inputs.learner, args.folds, args.repeats, args.seed
    )


def dependence(inputs: Inputs) -> Report:
    """Trace the mean probability along each non-binary feature."""
    return explanation.trace_dependence(
        inputs.dataset, inputs.learner, inputs.args.features
    )


def eliminate(inputs: Inputs) -> Report:
    """Select features by cross-validated recursive elimination."""
    args = inputs.args
    return explanation.eliminate_features(
        inputs.dataset, inputs.learner, args.folds, args.step, args.metric, args.seed
    )


def submit(inputs: Inputs) -> Report:
    """Fit a model, score the unlabelled rows and write the prediction file."""
    tables = (inputs.training, inputs.scoring)
    threshold = inputs.args.threshold
    if inputs.is_manifest:
        return submission.submit_manifest(
            *tables, inputs.learner, threshold, inputs.recipe
        )
    return submission.submit(*map(inputs.describe, tables), inputs.learner, threshold)


def train_digits(inputs: Inputs) -> Report:
    """Train the digit classifier on a folder of pixel CSV files."""
    args = inputs.args
    return digits.train_on_folder(
        inputs.spark, args.data, f"{args.output}/quarantine", args.epochs, args.seed
    )


def classify_digits(inputs: Inputs) -> Report:
    """Label a Parquet table of pictures with a saved digit classifier."""
    return digits.classify(
        inputs.spark.read.parquet(inputs.args.data), inputs.args.model_folder
    )


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job."""
    parser = argparse.ArgumentParser(prog="sievefold", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    paths, data, model, folds, metric = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )

    paths.add_argument("--data", required=True, help="the file or folder to work on")
    paths.add_argument(
        "--output", required=True, help="the folder that receives the job's tables"
    )
    paths.add_argument("--seed", type=int, default=DEFAULT_SEED)
    data.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    data.add_argument(
        "--exclude",
        type=parse_names,
        help="features to leave out, in place of the defaults",
    )
    data.add_argument(
        "--wide", action="store_true", help="derive all features of a manifest"
    )
    data.add_argument("--id", help="the id column of a table of ready-made features")
    data.add_argument("--label", help="its label column")
    data.add_argument(
        "--columns", type=parse_names, help="its features; by default all other columns"
    )
    data.add_argument(
        "--categorical",
        type=parse_names,
        help="those that are categories, whatever their type",
    )
    model.add_argument("--model", choices=list(LEARNERS), default="forest")
    model.add_argument(
        "--option", type=_option, action="append", default=[], metavar="NAME=VALUE"
    )
    folds.add_argument("--folds", type=int, default=DEFAULT_FOLDS)
    metric.add_argument(
        "--metric",
        type=_metric,
        default="accuracy",
        help=f"one of {', '.join(METRICS_BY_NAME)}",
    )

    def command(
        job: Callable[[Inputs], Report], *shared: argparse.ArgumentParser
    ) -> Callable:
        added = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, parents=[paths, *shared]
        )
        added.set_defaults(job=job)
        return added.add_argument

    argument = command(inspect, data)
    argument(
        "--scoring-data",
        help="an unlabelled manifest, to list the vocabularies of both",
    )
    command(correlate, data)
    argument = command(suggest_features, data)
    for threshold in fields(AuditThresholds):
        argument(f"--{threshold.name}-threshold", type=float, default=threshold.default)
    command(train, data, model)
    argument = command(cross_validate, data, model, folds)
    argument(
        "--metrics",
        type=_metrics,
        default=["accuracy"],
        help=f"any of {','.join(METRICS_BY_NAME)}",
    )
    argument(
        "--threshold",
        type=float,
        help="also judge the folds at this decision threshold",
    )
    argument(
        "--find-threshold",
        action="store_true",
        help="also find each fold's best F1 threshold",
    )
    argument = command(search, data, model, folds, metric)
    argument("--type", choices=SEARCH_TYPES, default="grid")
    argument("--space", type=_space, default="default", help=SPACE_HELP)
    argument(
        "--draws",
        type=int,
        default=RANDOM_CANDIDATES,
        help="the candidates of a random search",
    )
    argument = command(shuffle_importance, data, model)
    argument("--repeats", type=int, default=DEFAULT_SHUFFLES)
    argument = command(drop_importance, data, model, folds)
    argument("--repeats", type=int, default=1)
    argument = command(dependence, data, model)
    argument(
        "--features", type=parse_names, help="the features to trace; by default all"
    )
    argument = command(eliminate, data, model, folds, metric)
    argument("--step", type=int, default=1, help="the inputs to remove at a time")
    argument = command(submit, data, model)
    argument("--scoring-data", required=True, help="the unlabelled file or folder")
    argument("--threshold", type=float, default=DEFAULT_THRESHOLD)
    argument = command(train_digits)
    argument("--epochs", type=int, default=DEFAULT_EPOCHS)
    argument = command(classify_digits)
    argument("--model-folder", required=True, help="where train-digits saved its model")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if (getattr(args, "id", None) is None) != (getattr(args, "label", None) is None):
        parser.error("--id and --label go together")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    report = args.job(Inputs(spark, args)).write(args.output)
    if report.model is not None:
        save_model(spark, report.model, f"{args.output}/model")
    for name, rows in report.tables.items():
        print(f"{args.output}/{name}")
        rows.show(MAX_DISPLAY_ROWS, truncate=60)


def _parse_value(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _metric(name: str) -> str | Metric:
    validate_choice("metric", name, METRICS_BY_NAME)
    return METRICS_BY_NAME[name]


def _metrics(text: str) -> list[str | Metric]:
    return list(map(_metric, parse_names(text)))


def _space(text: str) -> str | SearchSpace:
    def values(given: list | dict) -> object:
        if not isinstance(given, dict):
            return given
        ((kind, ends),) = given.items()
        validate_choice("distribution", kind, DISTRIBUTIONS)
        return DISTRIBUTIONS[kind](*ends)

    space = _parse_value(text)
    return (
        {name: values(given) for name, given in space.items()}
        if isinstance(space, dict)
        else space
    )


def _option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, _parse_value(value)
