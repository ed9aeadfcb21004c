"""Small standard tables with nulls, duplicates, ties, extreme values and one hot key.

All data is synthetic, including the deliberately corrupted lines and messages.
"""

import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.schema import ANSWERS, FEATURES, TABLES

MAX_LONG = 2**63 - 1
NAN, INF = math.nan, math.inf
HOT_USER_ID = 7
USER_IDS = [HOT_USER_ID] * 12 + [
    None,
    -5,
    0,
    9,
    10,
    2**32 + 7,
    MAX_LONG,
    *range(20, 36),
]
MOVIE_IDS = [3] * 8 + [None, -MAX_LONG - 1, 9, 10, 2**40, *range(100, 130)]
TITLES = [
    None,
    "",
    " a | b ",
    'line\nends\r\n"\\N"\t',
    "%",
    "100%7C",
    "\N{BYTE ORDER MARK}é",
]


def write_tables(output_dir, tables):
    """Write all standard tables as Parquet in random row order; omitted tables are empty."""
    for name, ddl in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        random.Random(name).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_survey_answers(rng):
    """Generate answers where ``smoker`` is a noisy function of ``age`` and ``gen_hlth``."""
    answers = {name: float(rng.random() < 0.4) for name in ANSWERS}
    answers |= {"bmi": rng.randint(150, 450) / 10, "chol_check": 1.0}
    answers |= {"age": float(rng.randint(1, 13)), "gen_hlth": float(rng.randint(1, 5))}
    risk = answers["age"] / 13 + answers["gen_hlth"] / 5 + rng.gauss(0, 0.1)
    return answers | {"smoker": float(risk > 1.0)}


def generate_low_rank_ratings(users=60, movies=40, density=0.7):
    """Generate ratings from rank-2 user and movie factors, with IDs wider than 32 bits."""
    rng = random.Random(1)
    user_factors = {
        2**33 + user: (rng.uniform(0.3, 2), rng.uniform(0, 1)) for user in range(users)
    }
    movie_factors = {
        2**40 - movie: (rng.uniform(1, 2), rng.uniform(0, 2)) for movie in range(movies)
    }
    ratings = [
        (user_id, movie_id, round(math.sumprod(user_vector, movie_vector)))
        for user_id, user_vector in user_factors.items()
        for movie_id, movie_vector in movie_factors.items()
        if rng.random() < density
    ]
    rng.shuffle(ratings)
    return [(3 * index, *row, rng.randint(0, 999)) for index, row in enumerate(ratings)]


def make_survey_payload(respondent_id, answers=None, **overrides):
    """Build a JSON survey payload, valid by default; ``overrides`` adds or replaces fields."""
    fields = {name: (answers or {}).get(name, 1.0) for name in FEATURES}
    return json.dumps({**fields, "id": respondent_id, **overrides}).encode()


def _number_lines(lines_by_file):
    lines = [(name, text) for name, texts in lines_by_file.items() for text in texts]
    return [(2**40 + 3 * index, name, text) for index, (name, text) in enumerate(lines)]


def _generate_rating_lines(rng):
    def make_valid_line():
        user_id = rng.choice(USER_IDS) or 1
        movie_id = rng.choice(MOVIE_IDS) or 1
        return f"{user_id}\t{movie_id}\t{rng.randint(1, 5)}\t{rng.randint(98, 102)}"

    valid_edge_cases = [
        "+7\t003\t-0\t100",
        '7\t3\t9\t100\t"open\t\t',
        f"{MAX_LONG}\t9\t{2**31 - 1}\t0",
    ]
    malformed_lines = [
        "",
        "7",
        "7\t3\t4",
        "\t\t\t",
        "7,3,4,100",
        "user\tmovie\tstars\ttime",
        "\N{BYTE ORDER MARK}7\t3\t4\t100",
        "7\t 3\t4\t100",
        "7\t3\t4\t100 ",
        "7\t3\t4\t100\r",
        "7\t3\t4.0\t100",
        "7\t3\t1e0\t100",
        '7\t"3"\t4\t100',
        "7\t3\t+\t100",
        "٧\t3\t4\t100",
        f"{MAX_LONG + 1}\t3\t4\t100",
        f"7\t3\t{2**31}\t100",
    ]
    return _number_lines(
        {
            "clean.tsv": [make_valid_line() for _ in range(150)] + valid_edge_cases,
            "Clean.tsv": [make_valid_line() for _ in range(40)]
            + malformed_lines
            + [make_valid_line()],
            "first line bad.tsv": ["", make_valid_line()],
        }
    )


def _generate_survey_lines(rng):
    def make_record(**overrides):
        return ",".join(map(str, (generate_survey_answers(rng) | overrides).values()))

    fields = [
        *(
            "",
            " ",
            '""',
            '" "',
            " 27 ",
            '" 27.5 "',
            "+2.7E1",
            "-0.0",
            ".5",
            "5.",
            "007",
            "1e999",
        ),
        *("NaN", "Infinity", "1d", "0x1p3", "1_0", "\t1", "٧", "refusé", "#", "\\"),
        *('"27,5"', '"said ""no"", left"', '"back\\"', "1e", "--1", "null"),
    ]
    edge_cases = [make_record(bmi=field) for field in fields]
    edge_cases += [make_record(diabetes_012=field, sex='"1"') for field in fields]
    edge_cases += [
        "",
        "   ",
        "\t",
        ",",
        "1.0",
        make_record(smoker=9),
        make_record(smoker=""),
        make_record() + ",x" * 40,
    ]
    edge_cases += [
        make_record().replace(",", ";"),
        '"1","2"',
        make_record() + ',"a, b"',
    ]
    header = ",".join(ANSWERS)
    return _number_lines(
        {
            "b.csv": [
                header,
                *(make_record() for _ in range(200)),
                *edge_cases,
                *edge_cases[:3],
            ],
            "a.csv": [header, make_record(), header, make_record()],
            "only header.csv": [header, ""],
        }
    )


def _generate_survey_rows(rng):
    rows = [generate_survey_answers(rng) for _ in range(400)]
    rows += [rows[0]] * 30
    for value in (None, NAN, INF, -INF, 7.0, -0.0, 1e-300):
        rows += [
            generate_survey_answers(rng) | {name: value}
            for name in ("smoker", "bmi", "high_bp")
        ]
    ids = [-3, MAX_LONG, 2**53 + 1, *range(0, 2 * len(rows), 2)]
    return [(row_id, *row.values()) for row_id, row in zip(ids, rows)]


def _generate_survey_messages(rng):
    payloads = [
        make_survey_payload(
            rng.choice([4, 4, rng.randint(0, 2000)]), generate_survey_answers(rng)
        )
        for _ in USER_IDS
    ]
    bmi_values = (
        None,
        "27.5",
        " 27",
        "NaN",
        "",
        "1e999",
        "1e2",
        True,
        [1],
        {"bmi": 1},
        10**30,
        "1\n",
    )
    payloads += [make_survey_payload(5, bmi=value) for value in bmi_values]
    payloads += [
        make_survey_payload(value)
        for value in (12.0, "12.0", "1.2e1", 12.5, -3, 2**53 - 1, 2**53)
    ]
    valid = make_survey_payload(6)
    payloads += [
        None,
        b"",
        b" ",
        b"null",
        b"12",
        b"{}",
        b"[" + valid + b"]",
        b"\xff\xfe",
    ]
    payloads += [valid[:-1], valid[:40], valid + b"x", valid + valid, valid + b"}"]
    payloads += [b" %b\n" % valid, valid.replace(b'"', b"'")]
    payloads += [valid.replace(b"bmi", b"BMI"), valid.replace(b",", b",\n")]
    payloads += [
        make_survey_payload(8, note="a } b", device={"id": 1}),
        valid[:-1] + b', "note": "\xff"}',
    ]
    base_time = datetime(2021, 3, 28, 2, 30)
    return [
        (-20 + 5 * index, index % 3, base_time - timedelta(days=index % 9), payload)
        for index, payload in enumerate(rng.sample(payloads, len(payloads)))
    ]


def _generate_class_scores(rng):
    scores = [
        None,
        NAN,
        INF,
        -0.0,
        0.0,
        0.5,
        0.5,
        0.5,
        math.nextafter(0.5, 1),
        -2.0,
        1e300,
    ]
    classes = [0.0, 0.0, 0.0, 1.0, 1.0, 1.0, -0.0, 2.0, None, NAN, INF]
    folds = [None, 1, 2, 3]
    rows = []
    for case_id in range(150):
        fold, label, prediction = (
            rng.choice(folds),
            rng.choice(classes),
            rng.choice(classes),
        )
        score = rng.random() + (label == 1) / 4
        rows += [
            (case_id, "wide", candidate, fold, label, prediction, score)
            for candidate in (2, 3)
        ]
        rows.append((case_id, "wide", 1, fold, label, prediction, rng.choice(scores)))
        rows.append((case_id, "Wide", 1, fold, label, 0.0, 0.25))
    rows += [
        (case_id, "one class", case_id % 2, 1, case_id % 2.0, 1.0, case_id / 10)
        for case_id in range(10)
    ]
    return [*rows, *rows[:9], (1, "", 1, None, None, None, None)]


def generate_edge_case_tables():
    """Return edge-case rows for every standard table, keyed by table name."""
    rng = random.Random(0)
    rating_values = [1, 2, 3, 4, 5] * 4 + [None, 0, 9]
    timestamps = [
        None,
        -1,
        0,
        99,
        100,
        101,
        1_614_556_799,
        1_614_556_800,
        253_402_300_800,
        MAX_LONG,
    ]
    strings = [
        "cook",
        "Cook",
        " cook ",
        "",
        " ",
        None,
        "Été",
        "Éte",
        "\U0001f3ac",
        "￮",
    ]
    forecasts = [None, NAN, INF, -1.5, 3.0, 3.0, 3.0, 3.3, 4.7, 6.1]
    forecast_rows = [
        (
            rng.choice(USER_IDS),
            rng.choice(MOVIE_IDS),
            model,
            rng.choice(forecasts),
            rng.choice(rating_values),
        )
        for model in ["main"] * 400 + ["Main"] * 60
    ]
    rare_model_rows = [(1, 1, "blind", NAN, 3), (1, 1, "harsh", 1.0, 1)]
    fixed_viewer_rows = [(HOT_USER_ID, 30, "X", "cook", "007"), (22, 0, "F", "\t", "1")]
    fixed_viewer_rows.append((99, 1, "M", "a", "1"))
    genres = {"First": 0, "Second": 1, "second": 1, "Third": 2, "Off": -1, "Far": 9}
    other_viewer_ids = sorted(set(USER_IDS) - {None, HOT_USER_ID, 21, 22})
    return {
        "ratings": [
            (
                7 * index - 50,
                *map(rng.choice, (USER_IDS, MOVIE_IDS, rating_values, timestamps)),
            )
            for index in range(1103)
        ],
        "rating_lines": _generate_rating_lines(rng),
        "viewers": fixed_viewer_rows
        + [
            (
                user_id,
                rng.choice([None, -3, 9, 10, 999]),
                *map(rng.choice, (strings, strings, strings)),
            )
            for user_id in other_viewer_ids
        ],
        "movies": [
            (
                *(movie_id, TITLES[movie_id % len(TITLES)], "05-Mar-2014", None, ""),
                rng.choice([None, [], [1], [0, 1, 1], [1, None, 2, 1]]),
            )
            for movie_id in sorted(set(MOVIE_IDS) - {None, 100})
        ],
        "genres": list(genres.items()),
        "viewer_requests": [
            (index, user_id, None)
            for index, user_id in enumerate(USER_IDS[:22] + [555])
        ],
        "rating_forecasts": [*forecast_rows, *forecast_rows[:20], *rare_model_rows],
        "survey_rows": _generate_survey_rows(rng),
        "survey_lines": _generate_survey_lines(rng),
        "survey_messages": _generate_survey_messages(rng),
        "class_scores": _generate_class_scores(rng),
        "survey_followups": [
            (
                index,
                rng.choice([4, 4, 5, 6, 12, 8, -3, 777_777, None]),
                rng.choice([0.0, 1.0, 0.0, 1.0, 9.0, NAN, None]),
                datetime(2021, 5, rng.randint(1, 3)),
            )
            for index in range(60)
        ],
    }
