"""DuckDB reference queries that the tests use to verify rating jobs with exact results."""

_PARSED_LINES_CTE = """
fields AS (
    SELECT *, string_split(line_text, chr(9)) AS f FROM rating_lines
), checked AS (
    SELECT *, CASE
        WHEN len(f) < 4 THEN 'short'
        WHEN regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INT) IS NOT NULL
         AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
        THEN 'ok' ELSE 'bad_number' END AS status
    FROM fields
), parsed AS (
    SELECT line_id, file_name, status,
        if(status = 'ok', TRY_CAST(f[1] AS BIGINT), NULL) AS user_id,
        if(status = 'ok', TRY_CAST(f[2] AS BIGINT), NULL) AS movie_id,
        if(status = 'ok', TRY_CAST(f[3] AS INT), NULL) AS rating,
        if(status = 'ok', TRY_CAST(f[4] AS BIGINT), NULL) AS unix_time
    FROM checked
)"""

_FILE_ORDER = "ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, seq_no"

_IS_USABLE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"

_FOLDS_CTE = f"""
folded AS (
    SELECT *, (5 * (row_number() OVER (ORDER BY seq_no) - 1) // count(*) OVER () + 1)::INT AS fold
    FROM ratings
), usable AS (
    SELECT * FROM folded WHERE {_IS_USABLE}
), folds AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS fold
), base AS (
    SELECT folds.fold, user_id, movie_id, rating FROM folds JOIN usable ON usable.fold <> folds.fold
)"""

_USER_ROWS_CTE = """
user_rows AS (
    SELECT seq_no, user_id,
        if(user_id IS NULL, NULL, row_number() OVER (PARTITION BY user_id ORDER BY seq_no))
            AS user_row
    FROM ratings
)"""

_SCORED_CTE = """
scored AS (
    SELECT *, forecast::DOUBLE - rating AS error
    FROM rating_forecasts WHERE rating IS NOT NULL AND isfinite(forecast)
)"""

_RANKED_FORECASTS_CTE = """
places AS (
    SELECT model_name, user_id, movie_id, max(forecast) AS forecast, max(rating) AS rating,
        row_number() OVER (PARTITION BY model_name, user_id ORDER BY max(forecast) DESC, movie_id)
            ::INT AS place
    FROM logged
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(forecast)
    GROUP BY model_name, user_id, movie_id
)"""

LINE_OUTCOMES = f"WITH {_PARSED_LINES_CTE} SELECT * EXCLUDE (file_name) FROM parsed"

FILE_LOAD_REPORT = f"""
WITH {_PARSED_LINES_CTE}, placed AS (
    SELECT file_name, status <> 'ok' AS is_bad,
        row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
    FROM parsed
)
SELECT file_name, count(*) AS line_count, count(*) FILTER (is_bad) AS bad_lines,
    min(line_no) FILTER (is_bad) AS first_bad_line, NOT bool_or(is_bad) AS accepted,
    if(bool_or(is_bad), 0, count(*)) AS loaded_rows
FROM placed GROUP BY file_name
"""

MERGED_RATINGS = f"""
WITH {_PARSED_LINES_CTE}, offered AS (
    SELECT user_id, movie_id, rating, unix_time, 'delivery' AS origin, line_id AS arrival
    FROM parsed WHERE status = 'ok'
    UNION ALL
    SELECT user_id, movie_id, rating, unix_time, 'history', seq_no FROM ratings WHERE {_IS_USABLE}
)
SELECT * EXCLUDE (arrival),
    arrival + if(origin = 'history', 0, (SELECT coalesce(max(seq_no), 0) + 1 FROM ratings)
        - (SELECT min(line_id) FROM rating_lines)) AS seq_no
FROM offered
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY unix_time DESC NULLS LAST, origin = 'delivery' DESC, arrival DESC
) = 1
"""

RELEASED_RATINGS = """
WITH newest AS (
    FROM ratings JOIN movies USING (movie_id) WHERE rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY unix_time DESC NULLS LAST, seq_no DESC
    ) = 1
), kept AS (
    FROM newest JOIN viewers USING (user_id)
    WHERE age IS NOT NULL
        AND trim(gender, ' ') <> '' AND trim(occupation, ' ') <> '' AND trim(zip_code, ' ') <> ''
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 20
), named AS (
    SELECT movie_id, list(genre_name ORDER BY flag_index, genre_name) AS genre_names
    FROM movies JOIN genres ON flag_index >= 0 AND genre_flags[flag_index + 1] = 1 GROUP BY movie_id
)
SELECT dense_rank() OVER (ORDER BY user_id) AS user_no,
    dense_rank() OVER (ORDER BY movie_id) AS movie_no,
    rating, unix_time, age, gender, occupation, zip_code, title, release_date,
    coalesce(genre_names, []) AS genre_names
FROM kept LEFT JOIN named USING (movie_id)
"""

DATASET_COUNTS = """
SELECT count(*) AS total_rows,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT movie_id) AS movie_count,
    count(DISTINCT (user_id, movie_id)) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL)
        AS pair_count,
    count(*) FILTER (user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR unix_time IS NULL)
        AS incomplete_rows,
    count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS off_scale_rows,
    (SELECT count(user_id) FROM (SELECT user_id FROM ratings GROUP BY 1 HAVING count(*) < 20))
        AS light_users,
    (SELECT count(DISTINCT user_id) FROM ratings ANTI JOIN viewers USING (user_id))
        AS unknown_users,
    (SELECT count(DISTINCT movie_id) FROM ratings ANTI JOIN movies USING (movie_id))
        AS unknown_movies
FROM ratings
"""

CLEAN_RATINGS = """
WITH good AS (
    SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
)
SELECT seq_no, user_id, movie_id, rating, unix_time FROM good
WHERE user_id IN (SELECT user_id FROM good GROUP BY 1 HAVING count(DISTINCT movie_id) >= 20)
  AND user_id IN (
    SELECT user_id FROM viewers
    WHERE age IS NOT NULL
      AND trim(gender, ' ') <> '' AND trim(occupation, ' ') <> '' AND trim(zip_code, ' ') <> ''
  )
"""

ROW_IDS = """
SELECT seq_no, row_number() OVER (ORDER BY seq_no) - 1 AS row_id,
    user_id, movie_id, rating, unix_time
FROM ratings
"""

DENSE_IDS = """
SELECT seq_no, user_id, movie_id,
    if(user_id IS NULL, NULL, dense_rank() OVER (ORDER BY user_id NULLS LAST)) AS user_index,
    if(movie_id IS NULL, NULL, dense_rank() OVER (ORDER BY movie_id NULLS LAST)) AS movie_index
FROM ratings
"""

ENCODED_OCCUPATIONS = """
WITH dictionary AS (
    SELECT occupation, row_number() OVER (ORDER BY count(*) DESC, occupation) - 1 AS label_index
    FROM viewers WHERE occupation IS NOT NULL GROUP BY occupation
)
SELECT user_id, occupation, label_index FROM viewers LEFT JOIN dictionary USING (occupation)
"""

SORTED_LINES = f"""
SELECT seq_no, row_number() OVER ({_FILE_ORDER}) AS sort_pos,
    concat(user_id, chr(9), movie_id, chr(9), rating, chr(9), unix_time) AS line_text
FROM ratings
"""

POSITION_SLICES = """
WITH placed AS (
    SELECT seq_no, row_number() OVER (ORDER BY seq_no) AS row_pos, user_id, movie_id FROM ratings
)
(SELECT 'head' AS slice_name, * FROM placed ORDER BY row_pos LIMIT 20000)
UNION ALL
(SELECT 'block', * FROM placed WHERE row_pos <= 40000 ORDER BY row_pos DESC LIMIT 20000)
UNION ALL
(SELECT 'tail', * FROM placed ORDER BY row_pos DESC LIMIT 60000)
"""

FOLD_POSITIONS = f"""
WITH {_FOLDS_CTE}
SELECT seq_no, user_id, movie_id, fold,
    row_number() OVER (PARTITION BY fold {_FILE_ORDER}) AS test_pos
FROM folded
"""

HOLDOUT_SPLITS = f"""
WITH {_USER_ROWS_CTE}
SELECT *, if(user_row BETWEEN 1 AND 10, 'test', 'base') AS side_a,
    if(user_row BETWEEN 11 AND 20, 'test', 'base') AS side_b
FROM user_rows
"""

CAPPED_TEST_SETS = f"""
WITH {_USER_ROWS_CTE}, settings(setting, first_row, last_row, max_test) AS (
    VALUES ('a', 1, 10, 100000), ('b', 11, 20, 100000), ('small', 1, 10, 500), ('one_out', 1, 1, 0)
)
SELECT setting, seq_no, user_id, user_row,
    row_number() OVER (PARTITION BY setting ORDER BY seq_no) AS test_no
FROM user_rows JOIN settings ON user_row BETWEEN first_row AND last_row
QUALIFY max_test <= 0 OR test_no <= max_test
"""

LATEST_RATINGS = """
SELECT seq_no, user_id, movie_id, unix_time,
    row_number() OVER (PARTITION BY user_id ORDER BY unix_time DESC, seq_no DESC)::INT AS recency
FROM ratings WHERE user_id IS NOT NULL AND unix_time IS NOT NULL
QUALIFY recency <= 10
"""

OLDER_RATINGS = f"""
SELECT seq_no, user_id, movie_id, rating, unix_time
FROM ratings ANTI JOIN ({LATEST_RATINGS}) USING (seq_no)
"""

COLD_START_COUNTS = f"""
WITH {_FOLDS_CTE}, tested AS (
    SELECT fold,
        EXISTS (FROM base b WHERE b.fold = t.fold AND b.user_id = t.user_id) AS has_user,
        EXISTS (FROM base b WHERE b.fold = t.fold AND b.movie_id = t.movie_id) AS has_movie
    FROM usable t
)
SELECT fold, count(has_user) AS test_rows,
    count(*) FILTER (has_user AND has_movie) AS known,
    count(*) FILTER (NOT has_user AND has_movie) AS new_user,
    count(*) FILTER (has_user AND NOT has_movie) AS new_movie,
    count(*) FILTER (NOT has_user AND NOT has_movie) AS new_both
FROM folds LEFT JOIN tested USING (fold) GROUP BY fold
"""

BASELINE_ERRORS = f"""
WITH {_FOLDS_CTE}, errors AS (
    SELECT fold, 'overall' AS baseline, mean - rating AS error
    FROM usable JOIN (SELECT fold, avg(rating) AS mean FROM base GROUP BY ALL) USING (fold)
    UNION ALL
    SELECT fold, 'user', mean - rating FROM usable
    JOIN (SELECT fold, user_id, avg(rating) AS mean FROM base GROUP BY ALL) USING (fold, user_id)
    UNION ALL
    SELECT fold, 'movie', mean - rating FROM usable
    JOIN (SELECT fold, movie_id, avg(rating) AS mean FROM base GROUP BY ALL) USING (fold, movie_id)
    UNION ALL
    SELECT fold, unnest(['overall', 'user', 'movie']), NULL FROM folds
)
SELECT fold, baseline, count(error) AS scored_rows, sqrt(avg(error * error)) AS rmse,
    avg(rmse) OVER (PARTITION BY baseline) AS mean_rmse
FROM errors GROUP BY fold, baseline
"""

_OFFSET_UPDATES = "".join(f""", movies_{step} AS MATERIALIZED (
    SELECT movie_id, count(*) AS rating_count, avg(rest - shift) / 1.1 AS shift
    FROM centered JOIN users_{step - 1} USING (user_id) GROUP BY movie_id
), users_{step} AS MATERIALIZED (
    SELECT user_id, count(*) AS rating_count, avg(rest - shift) / 1.1 AS shift
    FROM centered JOIN movies_{step} USING (movie_id) GROUP BY user_id
)""" for step in range(1, 22))

EXPECTED_RATINGS = f"""
WITH overall AS (
    SELECT avg(rating) FROM ratings WHERE {_IS_USABLE}
), centered AS MATERIALIZED (
    SELECT user_id, movie_id, rating - (FROM overall) AS rest FROM ratings WHERE {_IS_USABLE}
), users_0 AS (
    SELECT DISTINCT user_id, 0::DOUBLE AS shift FROM centered
){_OFFSET_UPDATES}
SELECT 'user' AS kind, user_id AS entity_id, rating_count, (FROM overall) + shift AS expected_rating
FROM users_21
UNION ALL
SELECT 'movie', movie_id, rating_count, (FROM overall) + shift FROM movies_21
"""

MODEL_ERRORS = """
SELECT model_name,
    count(rating) FILTER (isfinite(forecast)) AS scored_rows,
    count(rating) FILTER (forecast IS NULL OR NOT isfinite(forecast)) AS dropped_rows,
    sqrt(avg((forecast::DOUBLE - rating) ** 2) FILTER (isfinite(forecast))) AS rmse
FROM rating_forecasts GROUP BY model_name
"""

GENRE_ERRORS = f"""
WITH {_SCORED_CTE}
SELECT model_name, genre_name, count(*) AS scored_rows, sqrt(avg(error * error)) AS rmse
FROM scored JOIN movies USING (movie_id)
JOIN genres ON flag_index >= 0 AND genre_flags[flag_index + 1] = 1
GROUP BY ALL
"""

VIEWER_GROUP_ERRORS = f"""
WITH {_SCORED_CTE}, traits AS (
    SELECT model_name, error, unnest(['gender', 'occupation', 'age']) AS trait,
        unnest([gender, occupation, (10 * floor(age / 10))::BIGINT::VARCHAR]) AS given
    FROM scored LEFT JOIN viewers USING (user_id)
), named AS (
    SELECT *, translate(
        trim(given, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS folded FROM traits
)
SELECT model_name, trait, coalesce(nullif(folded, ''), 'unknown') AS group_name,
    count(*) AS scored_rows, sqrt(avg(error * error)) AS rmse
FROM named GROUP BY ALL
"""

TOP_FIVE_RECOMMENDATIONS = f"""
WITH logged AS (FROM rating_forecasts), {_RANKED_FORECASTS_CTE}
SELECT model_name, user_id, place, movie_id, forecast FROM places WHERE place <= 5
"""

REQUESTED_RECOMMENDATIONS = f"""
WITH logged AS (FROM rating_forecasts SEMI JOIN viewer_requests USING (user_id)), {_RANKED_FORECASTS_CTE}
SELECT model_name, user_id,
    list(struct_pack(movie_id, rating := forecast) ORDER BY place) AS recommendations
FROM places WHERE place <= 5 GROUP BY ALL
"""

HIT_RATES = f"""
WITH logged AS (FROM rating_forecasts WHERE rating IS NOT NULL), {_RANKED_FORECASTS_CTE}
SELECT model_name, count(DISTINCT user_id) AS user_count,
    count(*) FILTER (place <= 5) AS listed,
    count(*) FILTER (rating >= 4) AS liked,
    count(*) FILTER (place <= 5 AND rating >= 4) AS hits,
    hits / listed AS precision, if(liked = 0, 0, hits / liked) AS recall
FROM places GROUP BY model_name
"""

CATALOG_COVERAGE = f"""
WITH logged AS (FROM rating_forecasts), {_RANKED_FORECASTS_CTE}, counted AS (
    SELECT *, count(*) FILTER (place <= 5) OVER (PARTITION BY model_name, movie_id) AS lists
    FROM places
)
SELECT model_name, count(DISTINCT user_id) AS user_count,
    count(DISTINCT movie_id) AS scored_movies,
    count(DISTINCT movie_id) FILTER (place <= 5) AS listed_movies,
    listed_movies / scored_movies AS coverage, max(lists) / user_count AS top_movie_share
FROM counted GROUP BY model_name
"""

POPULAR_RECOMMENDATIONS = f"""
WITH usable AS (
    FROM ratings WHERE {_IS_USABLE}
), damped AS (
    SELECT movie_id,
        (sum(rating) + 20 * (SELECT sum(rating) / count(*) FROM usable)) / (count(*) + 20) AS score
    FROM usable GROUP BY movie_id
), best AS (
    SELECT *, row_number() OVER (ORDER BY score DESC, movie_id)::INT AS place FROM damped
)
SELECT DISTINCT user_id, place, movie_id, score
FROM viewer_requests ANTI JOIN usable USING (user_id) JOIN best ON place <= 5
WHERE user_id IS NOT NULL
"""
