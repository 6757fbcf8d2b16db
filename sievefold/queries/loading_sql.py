"""DuckDB SQL equivalents of the queries in `loading`."""

_LINES = r"""
    SELECT line_id, file_name, line_no, regexp_replace(line_text, '\r$', '') AS content FROM {table}
"""

LOAD_PASSENGER_CSV = rf"""
WITH lines AS ({_LINES.format(table="passenger_csv_lines")}),
well_quoted AS (
    SELECT line_id, file_name, line_no,
           regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS cells
    FROM lines
    WHERE content <> '' AND regexp_full_match(content || ',', '(("([^"]|"")*"|[^",][^,]*|),)*')
),
cells AS (
    SELECT line_id, file_name, line_no, place,
           CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END AS text
    FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM well_quoted)
),
named AS (
    SELECT c.line_id, c.file_name, h.text AS field,
           CASE WHEN c.text NOT IN (
               '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NaN', 'nan', '-NaN',
               '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', 'NULL', 'null', 'None'
           ) THEN c.text END AS text
    FROM cells c
    LEFT JOIN (SELECT * FROM cells WHERE line_no = 1) h USING (file_name, place)
    WHERE c.line_no > 1
),
checked AS (
    SELECT *, CASE
        WHEN field IS NULL THEN false
        WHEN text IS NULL THEN true
        WHEN field = 'PassengerId'
            THEN regexp_full_match(text, ' *[+-]?[0-9]+ *') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN field IN ('Survived', 'Pclass', 'SibSp', 'Parch')
            THEN regexp_full_match(text, ' *[+-]?[0-9]+ *') AND try_cast(text AS INT) IS NOT NULL
        WHEN field IN ('Age', 'Fare')
            THEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
        ELSE true END AS is_valid
    FROM named
)
SELECT line_id, file_name,
       try_cast(max(text) FILTER (field = 'PassengerId') AS BIGINT) AS passenger_id,
       try_cast(max(text) FILTER (field = 'Survived') AS INT) AS survived,
       try_cast(max(text) FILTER (field = 'Pclass') AS INT) AS pclass,
       max(text) FILTER (field = 'Name') AS full_name,
       max(text) FILTER (field = 'Sex') AS sex,
       try_cast(max(text) FILTER (field = 'Age') AS DOUBLE) AS age,
       try_cast(max(text) FILTER (field = 'SibSp') AS INT) AS sibsp,
       try_cast(max(text) FILTER (field = 'Parch') AS INT) AS parch,
       max(text) FILTER (field = 'Ticket') AS ticket,
       try_cast(max(text) FILTER (field = 'Fare') AS DOUBLE) AS fare,
       max(text) FILTER (field = 'Cabin') AS cabin,
       max(text) FILTER (field = 'Embarked') AS embarked
FROM checked
GROUP BY line_id, file_name
HAVING bool_and(is_valid) AND passenger_id IS NOT NULL
"""

LOAD_DIGIT_CSV = f"""
WITH lines AS ({_LINES.format(table="digit_csv_lines")}),
parsed AS (
    SELECT line_id, list_transform(string_split(content, ','), lambda x: try_cast(x AS INT)) AS numbers
    FROM lines
    WHERE line_no > 1 AND regexp_full_match(content, ' *[0-9]+ *(, *[0-9]+ *)*')
)
SELECT line_id, numbers[1] AS digit, list_transform(numbers[2:], lambda x: (x / 255)::FLOAT) AS pixels
FROM parsed
WHERE len(numbers) = 785 AND list_count(numbers) = 785 AND numbers[1] <= 9 AND list_max(numbers) <= 255
"""
