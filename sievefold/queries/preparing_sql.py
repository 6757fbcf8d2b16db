"""DuckDB SQL equivalents of the queries in `preparing`."""

from collections.abc import Sequence

NUMERIC_FEATURES = (
    "age",
    "fare",
    "fare_billed",
    "deposit",
    "party_size",
    "bags",
    "bag_kg",
    "bag_fee",
    "nights",
    "meal_count",
    "berth_level",
    "berth_depth",
    "stair_metres",
    "booked_day",
    "tax_rate",
    "has_pet",
    "levy",
    "upgrade_bid",
    "refund",
)
CATEGORICAL_FEATURES = ("port", "meal_plan", "agency", "sitting", "remark")


def build_numeric_unpivot_sql(
    table: str, id_col: str, features: Sequence[str], label: str = "survived"
) -> str:
    """Build SQL that unpivots numeric features into `id, survived, place, feature` and a finite or null `x`."""
    value_exprs = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name}::DOUBLE END" for name in features
    )
    return f"""
    SELECT {id_col} AS id, {label} AS survived, unnest(range({len(features)})) AS place,
           unnest({list(features)}) AS feature, unnest([{value_exprs}]) AS x
    FROM {table}"""


BOOKING_FEATURE_CTES = f"""
numbers AS ({build_numeric_unpivot_sql("bookings_train", "booking_id", NUMERIC_FEATURES)}),
texts AS (
    SELECT booking_id AS id, {len(NUMERIC_FEATURES)} + unnest(range({len(CATEGORICAL_FEATURES)})) AS place,
           unnest({list(CATEGORICAL_FEATURES)}) AS feature, unnest([{", ".join(CATEGORICAL_FEATURES)}]) AS x
    FROM bookings_train
),
levels AS (
    SELECT place, feature, x AS level, row_number() OVER (PARTITION BY place ORDER BY x) AS level_no,
           first(x) OVER (PARTITION BY place ORDER BY count(*) DESC, x) AS commonest
    FROM texts
    WHERE x IS NOT NULL
    GROUP BY place, feature, x
),
encoded AS (
    SELECT id, place, 0 AS level_no, feature, x FROM numbers
    UNION ALL
    SELECT id, place, level_no, feature || '_' || level, coalesce(x = level, false)::DOUBLE
    FROM texts JOIN levels USING (place, feature)
)"""

_MODEL_INPUT_CTES = f"""
{BOOKING_FEATURE_CTES},
means AS (
    SELECT feature, min(x) = max(x) AS is_constant,
           CASE WHEN is_constant THEN min(x) ELSE avg(x) END AS mean
    FROM numbers GROUP BY feature HAVING count(x) > 0
),
inputs AS (
    SELECT row_number() OVER (ORDER BY place, level)::INT AS input_no, *
    FROM (
        SELECT place, feature, 'num__' || feature AS input_name, mean,
               CASE WHEN is_constant THEN 1 ELSE stddev_pop(coalesce(x, mean)) END AS scale
        FROM numbers JOIN means USING (feature)
        GROUP BY place, feature, mean, is_constant
        UNION ALL BY NAME
        SELECT place, feature, 'cat__' || feature || '_' || level AS input_name, level,
               commonest AS fill_text
        FROM levels WHERE level_no > 1
    )
)"""

PREPARATION_STATISTICS = f"""
WITH {_MODEL_INPUT_CTES}
SELECT input_no, input_name, feature, mean, scale, fill_text FROM inputs
"""

DESIGN_MATRIX = f"""
WITH {_MODEL_INPUT_CTES},
elements AS (
    SELECT id, input_no, (coalesce(x, mean) - mean) / scale AS element
    FROM ({build_numeric_unpivot_sql("bookings_score", "booking_id", NUMERIC_FEATURES, label="NULL")}) JOIN inputs USING (feature)
    UNION ALL
    SELECT booking_id, input_no, (coalesce(x, fill_text) = level)::DOUBLE
    FROM (
        SELECT booking_id, unnest({list(CATEGORICAL_FEATURES)}) AS feature, unnest([{", ".join(CATEGORICAL_FEATURES)}]) AS x
        FROM bookings_score
    ) JOIN inputs USING (feature)
)
SELECT id AS booking_id, list(element ORDER BY input_no) AS inputs FROM elements GROUP BY id
"""

DUMMY_ENCODE = f"""
WITH {BOOKING_FEATURE_CTES}
SELECT id AS booking_id, list(x ORDER BY place, level_no) AS encoded,
       coalesce(list(feature ORDER BY place) FILTER (level_no > 0 AND x = 1), []) AS levels_set
FROM encoded
GROUP BY id
"""


def _build_imputation_sql(table: str, agg_func: str, no_mode: str) -> str:
    fill_queries = {
        name: f"SELECT {agg_func}(x) FROM numbers WHERE feature = '{name}'"
        for name in NUMERIC_FEATURES
    } | {
        name: f"SELECT coalesce(min(commonest), {no_mode}) FROM levels WHERE feature = '{name}'"
        for name in CATEGORICAL_FEATURES
    }
    finite_exprs = {
        name: f"CASE WHEN isfinite({name}) THEN {name}::DOUBLE END"
        for name in NUMERIC_FEATURES
    }
    select_list = ",\n".join(
        f"CASE WHEN ({fill_query}) IS NOT NULL THEN coalesce({finite_exprs.get(name, name)}, ({fill_query})) END AS {name}"
        for name, fill_query in fill_queries.items()
    )
    return (
        f"WITH {BOOKING_FEATURE_CTES}\nSELECT booking_id, {select_list}\nFROM {table}"
    )


IMPUTE_MEAN_MODE = _build_imputation_sql("bookings_score", "avg", no_mode="NULL")
IMPUTE_MEDIAN_MODE = _build_imputation_sql(
    "bookings_train", "median", no_mode="'missing'"
)

BALANCED_CLASS_WEIGHTS = """
SELECT booking_id, survived,
       count(*) OVER () / (count(DISTINCT survived) OVER () * count(*) OVER (PARTITION BY survived))
       AS weight
FROM bookings_train
WHERE survived IS NOT NULL
"""

DEPENDENCE_GRID = f"""
WITH {BOOKING_FEATURE_CTES},
spread AS (
    SELECT feature, list_sort(list(DISTINCT x)) AS found,
           quantile_cont(x, 0.05) AS low, quantile_cont(x, 0.95) AS high
    FROM numbers WHERE x IS NOT NULL GROUP BY feature
),
grids AS (
    SELECT feature, CASE WHEN len(found) < 100 THEN found
                    ELSE list_transform(range(100), lambda i: low + (high - low) * i / 99) END AS probes
    FROM spread WHERE len(found) > 2
)
SELECT feature, generate_subscripts(probes, 1)::INT AS point_no, unnest(probes) AS probe FROM grids
"""
