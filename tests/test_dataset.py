import math

import pytest

from sievefold.dataset import Dataset, parse_names
from sievefold.operators import encoding
from sievefold.operators.preparation import FeatureStatistics, Preprocessor
from sievefold.operators.profile import column_roles
from sievefold.plans.manifest import ACTIVE_FEATURES, ManifestRecipe
from sievefold.queries import features, preparing
from sievefold.queries.tables import read_manifests
from sievefold.session import create_local_dataframe
from tests.helpers import assert_rows


def test_infers_roles_from_types_unless_categoricals_are_declared(spark):
    df = create_local_dataframe(
        spark,
        [(1, 0, 3, "2.5", math.nan, True)],
        "id int, y int, grade int, size string, x float, flag boolean",
    )
    inferred = Dataset.describe(df, "id", "y")
    assert inferred.text().names == ["size"]
    assert inferred.rows.first().x is None
    declared = Dataset.describe(
        df, "id", "y", categorical=["grade"], exclude=["x", "flag", "unknown"]
    )
    assert_rows(declared.table(), [(1, 0, "3", 2.5)])
    assert_rows(
        column_roles(declared).select("feature", "is_numeric"),
        [("grade", False), ("size", True)],
    )


def test_error_lists_missing_columns(spark, small_tables):
    train_df, _ = read_manifests(spark, small_tables)
    with pytest.raises(ValueError, match=r"lacks the columns \['sex', 'cabin'\]"):
        ManifestRecipe().fit_transform(train_df.drop("sex", "cabin"))
    with pytest.raises(ValueError, match="lacks the columns"):
        Dataset.describe(train_df, "passenger_id", "survived", ["height"])


def test_transform_before_fit_raises(spark, small_tables):
    with pytest.raises(RuntimeError, match="fit the recipe"):
        ManifestRecipe().transform(read_manifests(spark, small_tables)[1])


def test_explicit_exclude_list_overrides_default(spark, small_tables):
    train_df, _ = read_manifests(spark, small_tables)
    assert tuple(ManifestRecipe().fit_transform(train_df).names) == ACTIVE_FEATURES
    default_features = set(ManifestRecipe(wide=True).fit_transform(train_df).names)
    custom_features = set(
        ManifestRecipe(wide=True, exclude=parse_names(" fare ,Age"))
        .fit_transform(train_df)
        .names
    )
    assert {"sibsp", "deck_A"} <= custom_features - default_features
    assert default_features - custom_features == {"fare"}


def test_training_and_scoring_data_get_same_wide_features(spark, odd_tables):
    train_df, scoring_df = read_manifests(spark, odd_tables)
    recipe = ManifestRecipe(wide=True).fit(train_df, scoring_df)
    assert recipe.transform(train_df).features == recipe.transform(scoring_df).features
    assert {"deck_Z", "deck_U", "deck_u", "ticket_token_new"} <= set(
        recipe.transform(train_df).names
    )


@pytest.mark.parametrize(
    ("query", "vector", "first_name"),
    [
        (features.scoring_indicators, "token_flags", "ticket_token_a"),
        (features.scoring_indicators, "deck_flags", "deck_ "),
        (preparing.dummy_encode, "encoded", "age"),
        (preparing.design_matrix, "inputs", "num__age"),
    ],
)
def test_vector_columns_store_element_names_in_metadata(
    spark, odd_tables, query, vector, first_name
):
    df = query(spark, odd_tables)
    names = df.schema[vector].metadata["names"]
    assert names[0] == first_name
    assert len(names) == len(df.first()[vector])


def test_preprocessing_statistics_exclude_held_out_fold(planted):
    fold = planted.rows.id % 3
    actual = FeatureStatistics(planted, fold).preparation(held_out=1)
    expected = Preprocessor.fit(planted.with_rows(planted.rows.filter(fold != 1)))
    assert actual.names == [
        "num__signal",
        "num__hint",
        "num__no.ise",
        "num__flat",
        "cat__kind_a",
        "cat__kind_b",
    ]
    assert_rows(
        actual.describe(planted.spark),
        expected.describe(planted.spark).collect(),
        tolerance=1e-12,
    )


def test_exceeding_max_levels_raises_instead_of_truncating(planted, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_LEVELS", 2)
    with pytest.raises(ValueError, match="more than 2 distinct values"):
        encoding.dummy_encode(planted)
