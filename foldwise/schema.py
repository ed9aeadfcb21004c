"""Schemas of the standard tables and column names of the health survey."""

# Survey answer columns, in the order they appear in files and tables.
ANSWERS = (
    "diabetes_012",
    "high_bp",
    "high_chol",
    "chol_check",
    "bmi",
    "smoker",
    "stroke",
    "heart_disease_or_attack",
    "phys_activity",
    "fruits",
    "veggies",
    "hvy_alcohol_consump",
    "any_healthcare",
    "no_doc_bc_cost",
    "gen_hlth",
    "ment_hlth",
    "phys_hlth",
    "diff_walk",
    "sex",
    "age",
    "education",
    "income",
)
TARGET = "smoker"
OTHER_TARGETS = ("high_bp", "high_chol")
FEATURES = tuple(answer for answer in ANSWERS if answer != TARGET)

LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_text STRING"
MESSAGES_SCHEMA = (
    "message_id BIGINT, topic_shard INT, sent_at TIMESTAMP_NTZ, payload BINARY"
)

TABLES = {
    "ratings": "seq_no BIGINT, user_id BIGINT, movie_id BIGINT, rating INT, unix_time BIGINT",
    "rating_lines": LINES_SCHEMA,
    "viewers": "user_id BIGINT, age INT, gender STRING, occupation STRING, zip_code STRING",
    "movies": (
        "movie_id BIGINT, title STRING, release_date STRING, video_release_date STRING, "
        "url STRING, genre_flags ARRAY<INT>"
    ),
    "genres": "genre_name STRING, flag_index BIGINT",
    "viewer_requests": "request_id BIGINT, user_id BIGINT, requested_at TIMESTAMP_NTZ",
    "rating_forecasts": (
        "user_id BIGINT, movie_id BIGINT, model_name STRING, forecast FLOAT, rating INT"
    ),
    "survey_rows": ", ".join(
        ["id BIGINT", *(f"{answer} DOUBLE" for answer in ANSWERS)]
    ),
    "survey_lines": LINES_SCHEMA,
    "survey_messages": MESSAGES_SCHEMA,
    "survey_followups": "followup_id BIGINT, id BIGINT, smoker DOUBLE, arrived_at TIMESTAMP_NTZ",
    "class_scores": (
        "case_id BIGINT, study STRING, candidate INT, fold INT, "
        "true_class DOUBLE, predicted_class DOUBLE, score DOUBLE"
    ),
}
