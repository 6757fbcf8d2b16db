"""DuckDB SQL equivalents of the queries in `features`."""

_TOKEN_PATTERN = r"[^\t-\r\x{85}\p{Z}]+"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_BOTH_MANIFESTS = """(
    SELECT 'train' AS source, * FROM passengers_train
    UNION ALL BY NAME
    SELECT 'score' AS source, * FROM passengers_score
)"""


def _derived(manifest: str) -> str:
    """Build a subquery that adds the row-level derived columns to `manifest`."""
    return f"""(
    SELECT *, CASE WHEN ticket_number > 0 THEN log10(ticket_number) END AS ticket_number_length
    FROM (
        SELECT *, CASE WHEN regexp_full_match(piece, '{_NUMBER_PATTERN}') AND isfinite(try_cast(piece AS DOUBLE))
                       THEN try_cast(piece AS DOUBLE) END AS ticket_number
        FROM (
            SELECT * REPLACE (CASE WHEN isfinite(age) THEN age END AS age,
                              CASE WHEN isfinite(fare) THEN fare END AS fare),
                   coalesce(sex = 'male', false)::INT AS male,
                   length(full_name)::INT AS name_length,
                   string_split(full_name, ',')[1] AS surname,
                   regexp_extract_all(ticket, '{_TOKEN_PATTERN}') AS ticket_pieces,
                   ticket_pieces[CASE WHEN len(ticket_pieces) IN (2, 3) THEN -1 ELSE 1 END] AS piece,
                   list_transform(regexp_extract_all(coalesce(ticket, ''), '[A-Za-z]+'),
                                  lambda run: lower(run)) AS tokens,
                   len(regexp_extract_all(coalesce(cabin, 'Unknown'), '{_TOKEN_PATTERN}'))::INT AS cabin_count,
                   nullif(left(coalesce(cabin, 'U'), 1), '') AS deck,
                   coalesce(cabin LIKE 'U%', true)::INT AS deck_u
            FROM {manifest}
        )
    )
)"""


_WITH_SURNAME_COUNTS = f"""(
    SELECT *, CASE WHEN surname IS NOT NULL THEN count(*) OVER (PARTITION BY surname) END
              AS same_lastname_count
    FROM {_derived("passengers_train")}
)"""

_TRAINING_VOCABULARIES = f"""(
    SELECT list_sort(list_distinct(flatten(list(tokens)))) AS all_tokens,
           list_sort(list_distinct(list(deck))) AS all_decks
    FROM {_derived("passengers_train")}
)"""
_TOKEN_FLAGS = "list_transform(all_tokens, lambda t: list_contains(tokens, t)::INT)"
_DECK_FLAGS = "list_transform(all_decks, lambda d: coalesce(deck = d, false)::INT)"

PASSENGER_FEATURES = f"""
SELECT passenger_id, survived, pclass, male, age, name_length, same_lastname_count, fare,
       ticket_number, ticket_number_length, deck_u
FROM {_WITH_SURNAME_COUNTS}
"""

EXCLUDE_FEATURES = f"SELECT * EXCLUDE (fare, ticket_number) FROM ({PASSENGER_FEATURES})"

SCORING_FEATURES = f"""
SELECT source, passenger_id, survived, pclass, male, age, name_length,
       greatest(count(surname) OVER (PARTITION BY surname), 1) AS same_lastname_count,
       fare, ticket_number, ticket_number_length, deck_u
FROM {_derived(_BOTH_MANIFESTS)}
"""

WIDE_FEATURES_WITH_NAMES = f"""
SELECT passenger_id, survived, pclass, male, sibsp, parch, age, name_length, same_lastname_count,
       fare, embarked, cabin_count, ticket_number, ticket_number_length,
       {_TOKEN_FLAGS} || {_DECK_FLAGS} AS indicators,
       list_transform(all_tokens, lambda t: 'ticket_token_' || t)
           || list_transform(all_decks, lambda d: 'deck_' || d) AS indicator_names
FROM {_WITH_SURNAME_COUNTS}, {_TRAINING_VOCABULARIES}
"""

WIDE_FEATURES = f"""
SELECT * EXCLUDE (indicator_names),
       list_filter(indicator_names, lambda n, i: indicators[i] = 1) AS indicators_set
FROM ({WIDE_FEATURES_WITH_NAMES})
"""

SCORING_INDICATORS = f"""
SELECT passenger_id, {_TOKEN_FLAGS} AS token_flags, {_DECK_FLAGS} AS deck_flags
FROM {_derived("passengers_score")}, {_TRAINING_VOCABULARIES}
"""

COMBINED_SURNAME_COUNTS = f"""
SELECT surname, count(*) AS n
FROM {_derived(_BOTH_MANIFESTS)}
WHERE surname IS NOT NULL
GROUP BY surname
"""

SURNAME_COUNT_LOOKUP = f"""
SELECT passenger_id, surname, coalesce(n, 1) AS same_lastname_count
FROM {_derived("passengers_score")}
LEFT JOIN (
    SELECT surname, count(*) AS n FROM {_derived("passengers_train")} GROUP BY surname
) USING (surname)
"""

COMBINED_VOCABULARY = f"""
WITH people AS {_derived(_BOTH_MANIFESTS)},
terms AS (
    SELECT 'surname' AS kind, surname AS term FROM people
    UNION SELECT 'ticket_token', unnest(tokens) FROM people
    UNION SELECT 'deck', deck FROM people
)
SELECT kind, term, row_number() OVER (PARTITION BY kind ORDER BY term) AS term_no
FROM terms
WHERE term IS NOT NULL
"""

EXPLORE_CABINS_TICKETS = f"""
WITH people AS {_derived("passengers_train")},
sizes AS (
    SELECT 'cabin' AS field, cabin_count AS pieces FROM people
    UNION ALL
    SELECT 'ticket', len(ticket_pieces)::INT FROM people WHERE ticket IS NOT NULL
)
SELECT field, pieces, count(*) AS n_rows, pieces = max(pieces) OVER (PARTITION BY field) AS is_max
FROM sizes
GROUP BY field, pieces
"""
