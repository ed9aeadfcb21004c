"""DuckDB reference queries used in tests to verify the survey jobs that have exact results.

DuckDB's JSON reader also accepts unquoted NaN and trailing commas, so those are tested separately.
"""

from foldwise.plans.scores.sql import rank_sum_auc_sql
from foldwise.schema import ANSWERS, FEATURES

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_KEYS = [*FEATURES, "id"]


def _parse_number_sql(expr: str) -> str:
    parsed = f"TRY_CAST({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{_DECIMAL}') AND isfinite({parsed}), {parsed}, NULL)"


def _elements(array_col: str, aliases: tuple[str, ...]) -> str:
    return ", ".join(
        f"{array_col}[{index}] AS {alias}" for index, alias in enumerate(aliases, 1)
    )


def _unpivot_sql(table: str, columns: tuple[str, ...]) -> str:
    return f"""(
        SELECT *, unnest({list(columns)}) AS name, unnest([{", ".join(columns)}]) AS value FROM {table}
    )"""


_RECORDS_CTE = f"""
record_lines AS (
    FROM survey_lines
    QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name) AND trim(line_text, ' ') <> ''
), records AS (
    SELECT line_id, file_name,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: trim(regexp_replace(field, '^"(.*)"$', '\\1'), ' ')
        ) AS fields,
        list_transform(fields, lambda field: {_parse_number_sql("field")}) AS numbers
    FROM record_lines
)"""

DECODED_MESSAGES = f"""
texts AS (
    SELECT *, try(decode(payload)) AS text FROM survey_messages
), objects AS (
    SELECT *, if(json_valid(text) AND regexp_matches(text, '^\\s*[{{]'), text, NULL) AS object
    FROM texts
), extracted AS (
    SELECT *,
        list_transform(json_extract_string(object, {_KEYS}), lambda field: {_parse_number_sql("field")})
            AS numbers,
        if(numbers[-1] = floor(numbers[-1]) AND abs(numbers[-1]) < 2 ** 53,
            TRY_CAST(numbers[-1] AS BIGINT), NULL) AS id
    FROM objects
), decoded AS (
    SELECT *, {_elements("numbers", FEATURES)},
        coalesce(id IS NOT NULL AND list_count(numbers) = {len(_KEYS)}, false) AS is_valid
    FROM extracted
)"""

NUMERIC_ANSWERS = f"""
WITH {_RECORDS_CTE} SELECT line_id, file_name, {_elements("numbers", ANSWERS)} FROM records
"""

CAST_AUDIT_COUNTS = f"""
WITH {_RECORDS_CTE}, cells AS (
    SELECT file_name, unnest({list(ANSWERS)}) AS answer,
        unnest(fields[:{len(ANSWERS)}]) AS field, unnest(numbers[:{len(ANSWERS)}]) AS value
    FROM records
)
SELECT file_name, answer, count(*) AS records, count(value) AS numbers,
    count(*) FILTER (field IS NULL OR field = '') AS blanks,
    count(*) FILTER (field <> '' AND value IS NULL) AS failures,
    min(value) AS min_value, max(value) AS max_value
FROM cells GROUP BY file_name, answer
"""

_SAMPLING_HASH = "('0x' || md5('0:' || id)[:8])::BIGINT"
_SPLIT_LABEL = (
    f"if(smoker IN (0, 1) AND {_SAMPLING_HASH} < 0.8 * 2 ** 32, 'offline', 'online')"
)

PREPARED_RECORDS = f"""
WITH {_RECORDS_CTE}, numbered AS (
    SELECT row_number() OVER (ORDER BY line_id) - 1 AS id, line_id, {_elements("numbers", ANSWERS)}
    FROM records
)
SELECT id, line_id, {_SPLIT_LABEL} AS side, * EXCLUDE (id, line_id) FROM numbered
"""

STORED_ROWS = f"SELECT id, {', '.join(ANSWERS)} FROM survey_rows"

STRATIFIED_SPLIT = f"SELECT id, smoker, {_SAMPLING_HASH} AS draw, {_SPLIT_LABEL} AS side FROM survey_rows"

FEATURE_VECTORS = f"""
WITH complete AS (
    FROM survey_rows WHERE {" AND ".join(f"isfinite({name})" for name in ANSWERS)}
), label_indexes AS (
    SELECT smoker, (row_number() OVER (ORDER BY count(*) DESC, smoker) - 1)::INT AS label_index
    FROM complete GROUP BY smoker
)
SELECT id, [{", ".join(FEATURES)}] AS features, label_index
FROM complete JOIN label_indexes USING (smoker)
"""

LABEL_INDEXES = f"""
SELECT name AS target, value AS class_value, count(*) AS row_count,
    (row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) - 1)::INT AS label_index
FROM {_unpivot_sql("survey_rows", ("smoker", "high_bp", "high_chol"))}
WHERE isfinite(value) GROUP BY name, value
"""

FEATURE_RANKING = f"""
WITH cases AS (
    SELECT name AS feature, value AS score, smoker AS true_class
    FROM {_unpivot_sql("survey_rows", FEATURES)} WHERE isfinite(value) AND smoker IN (0, 1)
), areas AS ({rank_sum_auc_sql("cases", "feature")})
SELECT feature, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc,
    row_number() OVER (ORDER BY round(abs(auc - 0.5), 9) DESC NULLS LAST, feature)::INT AS place
FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN areas USING (feature)
"""

TYPED_MESSAGES = f"""
WITH {DECODED_MESSAGES}
SELECT message_id,
    CASE WHEN is_valid THEN 'ok' WHEN object IS NULL THEN 'malformed' ELSE 'incomplete' END
        AS status,
    id, {", ".join(FEATURES)}
FROM decoded
"""

FIELD_KIND_COUNTS = f"""
WITH {DECODED_MESSAGES}, fields AS (
    SELECT unnest({_KEYS}) AS field_name, unnest(json_type(object, {_KEYS})) AS kind,
        unnest(numbers) AS value, 1 AS seen
    FROM decoded WHERE object IS NOT NULL
)
SELECT field_name,
    count(seen) FILTER (kind IS NULL) AS missing,
    count(seen) FILTER (kind = 'NULL') AS null_values,
    count(value) FILTER (kind <> 'VARCHAR') AS plain_numbers,
    count(value) FILTER (kind = 'VARCHAR') AS quoted_numbers,
    count(seen) FILTER (kind <> 'NULL' AND value IS NULL) AS unusable
FROM (SELECT unnest({_KEYS}) AS field_name) LEFT JOIN fields USING (field_name) GROUP BY field_name
"""

LEAKED_RESPONDENTS = f"""
WITH {DECODED_MESSAGES}
SELECT id, count(*) AS messages, min(message_id) AS first_message_id
FROM decoded SEMI JOIN survey_rows USING (id) GROUP BY id
"""

UNSEEN_MESSAGES = f"""
WITH {DECODED_MESSAGES} SELECT message_id, id FROM decoded ANTI JOIN survey_rows USING (id)
"""

FEATURE_SHIFTS = f"""
WITH {DECODED_MESSAGES}, observed AS (
    SELECT name, if(isfinite(value), value, NULL) AS offline, NULL::DOUBLE AS online
    FROM {_unpivot_sql("survey_rows", FEATURES)}
    UNION ALL
    SELECT name, NULL, value FROM {_unpivot_sql("decoded", FEATURES)} WHERE is_valid
    UNION ALL
    SELECT unnest({list(FEATURES)}), NULL, NULL
)
SELECT name AS feature, count(offline) AS offline_count, count(online) AS online_count,
    avg(offline) AS offline_mean, avg(online) AS online_mean,
    stddev_pop(offline) AS offline_sd, stddev_pop(online) AS online_sd,
    (online_mean - offline_mean) / nullif(offline_sd, 0) AS mean_shift
FROM observed GROUP BY name
"""
