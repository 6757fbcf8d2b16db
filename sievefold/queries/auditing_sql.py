"""DuckDB SQL equivalents of the queries in `auditing`.

The shared CTEs read from `numbers`, which has one row per record and numeric feature.
"""

from sievefold.queries.features_sql import (
    COMBINED_VOCABULARY,
    PASSENGER_FEATURES,
    WIDE_FEATURES_WITH_NAMES,
)
from sievefold.queries.preparing_sql import (
    BOOKING_FEATURE_CTES,
    build_numeric_unpivot_sql,
)

_ACTIVE_FEATURES = (
    "pclass",
    "male",
    "age",
    "name_length",
    "same_lastname_count",
    "fare",
    "ticket_number",
    "ticket_number_length",
    "deck_u",
)
_WIDE_NUMERIC_FEATURES = (
    "pclass",
    "male",
    "sibsp",
    "parch",
    "age",
    "name_length",
    "same_lastname_count",
    "fare",
    "cabin_count",
    "ticket_number",
    "ticket_number_length",
)

_PASSENGER_CELLS = f"""
numbers AS ({build_numeric_unpivot_sql(f"({PASSENGER_FEATURES})", "passenger_id", _ACTIVE_FEATURES)}),
texts AS (SELECT id, place, feature, '' AS x FROM numbers WHERE false)"""

_WIDE_CELLS = f"""
wide AS ({WIDE_FEATURES_WITH_NAMES}),
numbers AS (
    {build_numeric_unpivot_sql("wide", "passenger_id", _WIDE_NUMERIC_FEATURES)}
    UNION ALL
    SELECT passenger_id, survived, {len(_WIDE_NUMERIC_FEATURES)} + generate_subscripts(indicators, 1),
           unnest(indicator_names), unnest(indicators)
    FROM wide
)"""

_PROFILE = """
profile AS (
    SELECT place, feature, true AS is_numeric, count(*) AS n_rows, count(*) - count(x) AS n_missing,
           count(DISTINCT x) AS n_distinct,
           CASE WHEN count(x) > 1 AND n_distinct = 1 THEN 0 ELSE var_samp(x) END AS variance,
           CASE WHEN n_distinct <= 1 THEN 'constant' WHEN variance < 0.01 THEN 'low_variance'
                ELSE 'ok' END AS verdict
    FROM numbers GROUP BY place, feature
    UNION ALL
    SELECT place, feature, false, count(*), count(*) - count(x), count(DISTINCT x), NULL, NULL
    FROM texts GROUP BY place, feature
),
polynomial AS (SELECT * FROM profile WHERE is_numeric AND n_distinct > 10 ORDER BY place LIMIT 5),
gaps AS (
    SELECT feature, n_missing, n_missing / n_rows AS missing_rate, missing_rate >= 0.5 AS is_high,
           row_number() OVER (ORDER BY n_missing DESC, place)::INT AS rank
    FROM profile WHERE n_missing > 0
)"""

_PAIRS = """
centred AS (SELECT * REPLACE (x - median(x) OVER (PARTITION BY feature) AS x) FROM {cells}),
pairs AS (
    SELECT a.place AS place_a, b.place AS place_b, a.feature AS feature_a, b.feature AS feature_b,
           count(a.x + b.x) AS n,
           CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
                THEN least(1, greatest(-1, corr(a.x, b.x))) END AS r
    FROM centred a JOIN centred b USING (id)
    GROUP BY ALL
),
distinct_pairs AS (
    SELECT *, abs(r) AS abs_r, (abs_r * 1e9)::BIGINT AS strength FROM pairs WHERE place_a < place_b
),
strong AS (
    SELECT feature_a, feature_b, r,
           row_number() OVER (ORDER BY strength DESC, place_a, place_b)::INT AS rank
    FROM distinct_pairs WHERE abs_r > 0.7
),
redundant AS (SELECT * FROM distinct_pairs WHERE abs_r >= 0.9),
interactions AS (
    SELECT feature_a, feature_b, abs_r,
           row_number() OVER (ORDER BY strength DESC, place_b, place_a)::INT AS rank
    FROM distinct_pairs WHERE abs_r >= 0.3 AND abs_r < 0.9
    QUALIFY rank <= 3
)"""
_NUMERIC_PAIRS = _PAIRS.format(cells="numbers")

# With two classes the F-statistic equals t squared, so the p-value follows from the t-distribution
# CDF, a finite series in cos(atan(t / sqrt(df))) (Abramowitz and Stegun, 26.7.3 and 26.7.4).
_ANOVA = """
classes AS (
    SELECT place, feature, count(*) AS n, avg(x) AS mean, min(x) AS low, max(x) AS high,
           CASE WHEN low = high THEN 0 ELSE var_pop(x) * count(*) END AS squares,
           sum(sum(x)) OVER (PARTITION BY place) / sum(count(*)) OVER (PARTITION BY place) AS overall
    FROM (SELECT * REPLACE (coalesce(x - median(x) OVER (PARTITION BY place), 0) AS x) FROM numbers)
    WHERE survived IS NOT NULL
    GROUP BY place, feature, survived
),
f_values AS (
    SELECT place, feature, (sum(n) - count(*))::BIGINT AS df,
           CASE WHEN min(low) < max(high) AND count(*) > 1 AND df > 0
                THEN sum(n * (mean - overall) ** 2) / (count(*) - 1) / (sum(squares) / df) END AS f_value
    FROM classes GROUP BY place, feature
),
series AS (
    SELECT place, sum(exp(log_term)) AS total
    FROM (
        SELECT place, sum(CASE WHEN k > 1 THEN ln((k - 1) / k) ELSE 0 END) OVER (PARTITION BY place ORDER BY k)
                      - k / 2 * ln(1 + f_value / df) AS log_term
        FROM (SELECT *, unnest(range(df % 2, df - 1, 2)) AS k FROM f_values WHERE isfinite(f_value))
    )
    GROUP BY place
),
anova AS (
    SELECT feature, f_value, CASE WHEN isinf(f_value) OR tail < 1e-12 THEN 0 ELSE tail END AS p_value,
           coalesce(p_value > 0.05, false) AS is_weak,
           row_number() OVER (ORDER BY f_value::FLOAT DESC NULLS LAST, place)::INT AS rank
    FROM (
        SELECT *, atan(sqrt(f_value / df)) AS angle, sin(angle) * coalesce(total, 0) AS body,
               1 - CASE WHEN df % 2 = 0 THEN body ELSE 2 / pi() * (angle + body) END AS tail
        FROM f_values LEFT JOIN series USING (place)
    )
)"""

_RECOMMENDATIONS = f"""
{_PROFILE}, {_NUMERIC_PAIRS}, {_ANOVA},
findings AS (
    SELECT 'correlated' AS kind, feature_a AS feature, feature_b AS other_feature, abs_r AS measure
    FROM redundant
    UNION ALL SELECT 'interaction', feature_a, feature_b, abs_r FROM interactions
    UNION ALL SELECT 'weak', feature, '', p_value FROM anova WHERE is_weak
    UNION ALL SELECT verdict, feature, '', n_distinct FROM profile WHERE verdict = 'constant'
    UNION ALL SELECT verdict, feature, '', variance FROM profile WHERE verdict = 'low_variance'
    UNION ALL SELECT 'high_missing', feature, '', missing_rate FROM gaps WHERE is_high
    UNION ALL SELECT 'polynomial', feature, '', n_distinct FROM polynomial
),
steps AS (SELECT *, row_number() OVER (ORDER BY place_b, place_a) AS step FROM redundant),
walk(step, dropped) AS (
    SELECT 0::BIGINT, coalesce(list(feature), []) FROM profile WHERE verdict = 'constant'
    UNION ALL
    SELECT steps.step, CASE WHEN feature_a IN dropped THEN dropped ELSE dropped || [feature_b] END
    FROM walk JOIN steps ON steps.step = walk.step + 1
),
suggested AS (
    SELECT feature, keep, CASE
        WHEN keep THEN NULL
        WHEN verdict = 'constant' THEN 'constant'
        WHEN feature IN (SELECT unnest([feature_a, feature_b]) FROM redundant) THEN 'correlated'
        ELSE 'weak' END AS reason
    FROM (
        SELECT *, feature NOT IN (
            SELECT unnest(dropped) FROM walk UNION SELECT feature FROM anova WHERE p_value > 0.2
        ) AS keep
        FROM profile
    )
)"""

_INSPECTION = f"""
{_PROFILE},
shape AS (
    SELECT max(n_rows) AS "rows", count(*) AS "columns", sum(n_rows)::BIGINT AS cells,
           sum(n_missing)::BIGINT AS missing_cells,
           count(*) FILTER (n_missing > 0) AS columns_with_missing,
           count(*) FILTER (n_missing = 0) AS columns_without_missing
    FROM profile
)
SELECT 'shape' AS section, item, n,
       CASE WHEN item = 'missing_cells' THEN 100 * n / (SELECT nullif(cells, 0) FROM shape) END AS pct
FROM (UNPIVOT shape ON COLUMNS(*) INTO NAME item VALUE n)
UNION ALL SELECT 'missing', feature, n_missing, 100 * missing_rate FROM gaps
UNION ALL
SELECT 'target', survived::VARCHAR, count(*), 100 * count(*) / (SELECT "rows" FROM shape)
FROM numbers WHERE place = 0 AND survived IS NOT NULL GROUP BY survived"""

INSPECT_REPORT = f"""
WITH {_PASSENGER_CELLS}, {_INSPECTION}
UNION ALL SELECT 'vocabulary', kind, count(*), NULL FROM ({COMBINED_VOCABULARY}) GROUP BY kind
"""

INSPECT_CUSTOM_DATASET = f"WITH {BOOKING_FEATURE_CTES}, {_INSPECTION}"

CORRELATION_REPORT = f"""
WITH {_PASSENGER_CELLS}, {_NUMERIC_PAIRS}
SELECT feature_a, feature_b, n, pairs.r, rank AS strong_rank
FROM pairs LEFT JOIN strong USING (feature_a, feature_b)
"""

SUGGEST_FEATURES_REPORT = f"""
WITH RECURSIVE {_PASSENGER_CELLS}, {_RECOMMENDATIONS}
SELECT * FROM findings
UNION ALL SELECT coalesce('drop_' || reason, 'keep'), feature, '', NULL FROM suggested
"""

MISSING_SAMPLE = f"""
WITH {_PASSENGER_CELLS}, {_PROFILE}
SELECT id AS passenger_id, feature, rank AS feature_rank, x AS feature_value
FROM numbers JOIN gaps USING (feature)
WHERE rank <= 5 AND id IN (SELECT passenger_id FROM passengers_train ORDER BY 1 LIMIT 10)
"""

STRONG_CORRELATIONS_WIDE = f"""
WITH {_WIDE_CELLS},
ports AS (
    SELECT embarked AS port, row_number() OVER (ORDER BY embarked) AS port_no
    FROM wide WHERE embarked IS NOT NULL GROUP BY embarked
),
variables AS (
    SELECT id, place, feature, x FROM numbers
    UNION ALL
    SELECT passenger_id, (SELECT max(place) FROM numbers) + port_no, 'embarked_' || port,
           coalesce(embarked = port, false)::DOUBLE
    FROM wide, ports
),
{_PAIRS.format(cells="variables")}
SELECT * FROM strong
"""

TOP_UNIVARIATE_FEATURES = f"""
WITH {_WIDE_CELLS}, {_ANOVA}
SELECT feature, f_value, p_value, rank FROM anova WHERE f_value IS NOT NULL AND rank <= 10
"""

COLUMN_ROLES = f"""
WITH {BOOKING_FEATURE_CTES}, {_PROFILE}
SELECT feature, (place + 1)::INT AS feature_no, column_type IN ('DOUBLE', 'FLOAT') AS is_float,
       is_numeric, n_distinct, is_numeric AND n_distinct > 2 AS for_dependence,
       is_numeric AND n_distinct > 10 AS is_continuous,
       feature IN (SELECT feature FROM polynomial) AS polynomial_advice
FROM profile JOIN (DESCRIBE bookings_train) ON column_name = feature
"""

MISSING_PROFILE = f"WITH {BOOKING_FEATURE_CTES}, {_PROFILE} SELECT * FROM gaps"

VARIANCE_SCREEN = f"""
WITH {BOOKING_FEATURE_CTES}, {_PROFILE}
SELECT feature, n_distinct, variance, verdict FROM profile WHERE is_numeric
"""

ANOVA_SCREEN = f"WITH {BOOKING_FEATURE_CTES}, {_ANOVA} SELECT * FROM anova"

ENCODED_CORRELATION_MATRIX = f"""
WITH {BOOKING_FEATURE_CTES}, {_PAIRS.format(cells="encoded")}
SELECT feature_a, feature_b, n, r FROM pairs
"""

REDUNDANT_PAIRS = f"""
WITH {BOOKING_FEATURE_CTES}, {_PROFILE}, {_NUMERIC_PAIRS}
SELECT feature_a, feature_b, abs_r, a.n_missing AS missing_a, b.n_missing AS missing_b,
       CASE WHEN missing_a > missing_b THEN feature_a ELSE feature_b END AS advised_drop
FROM redundant JOIN profile a ON a.feature = feature_a JOIN profile b ON b.feature = feature_b
"""

INTERACTION_CANDIDATES = (
    f"WITH {BOOKING_FEATURE_CTES}, {_NUMERIC_PAIRS} SELECT * FROM interactions"
)

SUGGESTED_FEATURE_SET = (
    f"WITH RECURSIVE {BOOKING_FEATURE_CTES}, {_RECOMMENDATIONS} SELECT * FROM suggested"
)

FEATURE_RECOMMENDATIONS = (
    f"WITH RECURSIVE {BOOKING_FEATURE_CTES}, {_RECOMMENDATIONS} SELECT * FROM findings"
)

PIXEL_FEATURE_SCREEN = """
WITH inks AS (
    SELECT digit, (generate_subscripts(pixels, 1) - 1)::INT AS pixel_no, unnest(pixels) / 255 AS x
    FROM digit_images
    WHERE digit BETWEEN 0 AND 9 AND len(pixels) = 784 AND list_count(pixels) = 784
),
overall AS (
    SELECT pixel_no, count(*) AS n, avg(x) AS mean, min(x) = max(x) AS is_constant,
           CASE WHEN n > 1 AND is_constant THEN 0 ELSE var_samp(x) END AS variance
    FROM inks GROUP BY pixel_no
),
digits AS (
    SELECT pixel_no, count(*) AS size, avg(x) AS digit_mean, var_pop(x) * count(*) AS squares
    FROM inks GROUP BY pixel_no, digit
)
SELECT pixel_no, variance,
       CASE WHEN is_constant THEN 'constant' WHEN variance < 0.01 THEN 'low_variance' ELSE 'ok' END
       AS verdict,
       CASE WHEN NOT is_constant AND count(*) > 1 AND n > count(*) THEN
           sum(size * (digit_mean - mean) ** 2) / (count(*) - 1) / (sum(squares) / (n - count(*)))
       END AS f_value
FROM overall JOIN digits USING (pixel_no)
GROUP BY pixel_no, variance, is_constant, n
"""
