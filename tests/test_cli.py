import shlex

import pytest

from sievefold.cli import main
from sievefold.models.forest import RandomForest
from sievefold.models.persistence import load_model
from tests.helpers import write_lines_as_files, read_csv_records

pytestmark = pytest.mark.usefixtures("spark")

PASSENGER_ARGS = "--data {tables}/passengers_train.parquet"
LOGISTIC_ARGS = f"{PASSENGER_ARGS} --model logistic"
BOOKING_ARGS = "--data {tables}/bookings_train.parquet --id booking_id --label survived"
LOG_UNIFORM_C_SPACE = '{{"c": {{"log_uniform": [0.1, 10]}}}}'


def run(command: str, **paths) -> None:
    main(
        [arg.format(**paths) for arg in shlex.split(f"{command} --output {{home}}/out")]
    )


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        (
            f"inspect {PASSENGER_ARGS} --exclude age,fare,pclass,name_length",
            "missing_sample",
            30,
        ),
        (f"inspect {BOOKING_ARGS}", "missing_sample", 50),
        (
            f"correlate {BOOKING_ARGS} --columns age,fare,sitting",
            "correlation_matrix",
            16,
        ),
        (
            f"suggest-features {PASSENGER_ARGS} --wide --correlation-threshold 0.8",
            "top_features",
            10,
        ),
        (
            f"cross-validate {LOGISTIC_ARGS} --folds 3 --metrics f1,recall --threshold 0.4",
            "threshold_folds",
            3,
        ),
        (
            f"search {LOGISTIC_ARGS} --space narrow --type random --draws 4 --folds 2 --metric f1",
            "candidates",
            4,
        ),
        (
            f"search {LOGISTIC_ARGS} --space '{LOG_UNIFORM_C_SPACE}' --type random --draws 3 --folds 2 --metric brier",
            "candidates",
            3,
        ),
        (
            f"shuffle-importance {LOGISTIC_ARGS} --repeats 2 --exclude age",
            "permutation_importance",
            8,
        ),
        (f"drop-importance {LOGISTIC_ARGS} --folds 2", "drop_column_importance", 9),
        (f"dependence {LOGISTIC_ARGS} --features pclass", "partial_dependence", 3),
        (f"eliminate {LOGISTIC_ARGS} --step 3 --folds 2", "scores_by_size", 4),
        (
            f"submit {BOOKING_ARGS} --model logistic --scoring-data {{tables}}/bookings_score.parquet",
            "submission",
            120,
        ),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_each_command_writes_output_tables(
    small_tables, tmp_path, command, table, rows
):
    run(command, tables=small_tables, home=tmp_path)
    assert len(read_csv_records(tmp_path / "out" / table)) == rows


def test_cli_options_are_persisted_in_saved_model(spark, small_tables, tmp_path):
    write_lines_as_files(small_tables, "passenger_csv_lines", tmp_path)
    options = "--option n_estimators=7 --option max_depth=null --option class_weight=balanced --seed 3"
    run(f"train --format csv --data {{home}}/train {options}", home=tmp_path)
    expected = RandomForest(
        n_estimators=7, max_depth=None, class_weight="balanced", seed=3
    )
    assert load_model(spark, f"{tmp_path}/out/model").trial.learner == expected


def test_trains_digit_classifier_from_csv_directory(small_tables, tmp_path):
    write_lines_as_files(small_tables, "digit_csv_lines", tmp_path / "in")
    run("train-digits --data {home}/in --epochs 2", home=tmp_path)
    assert [
        row["epoch_no"] for row in read_csv_records(tmp_path / "out/learning_curve")
    ] == ["1", "2"]
    command = "classify-digits --data {tables}/digit_images.parquet --model-folder {home}/out/model"
    run(command, tables=small_tables, home=tmp_path)
    assert len(read_csv_records(tmp_path / "out/predictions")) == 80


def test_rejects_id_option_without_label(tmp_path):
    with pytest.raises(SystemExit):
        run("train --data anywhere --id booking_id", home=tmp_path)
