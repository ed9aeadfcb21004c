"""Fuzz tests comparing the parsers with Python's own on thousands of randomly corrupted inputs.

All input is synthetic.
"""

import csv
import json
import math
import random
import re
from collections import Counter
from datetime import datetime

import pytest
from foldwise.plans.health import messages, preparation
from foldwise.plans.ratings import ingest
from foldwise.schema import ANSWERS, FEATURES
from tests.support import collect_sorted_rows
from tests.tables import make_survey_payload, write_tables

PAYLOAD_KEYS = ("id", *FEATURES)
JSON_FRAGMENTS = [
    *(bytes([byte]) for byte in b'{}[]",:\\ \n\t\x00\x0c\xff/-+.e0'),
    *(
        b"null",
        b"NaN",
        b"1e400",
        b'"x":',
        b"\\u00e9",
        b"\\u12",
        "é\N{BYTE ORDER MARK}".encode(),
    ),
]
EDGE_CASE_VALUES = [
    "7.5",
    "-0",
    "1e2",
    "",
    None,
    False,
    [],
    {"a": {"b": "}"}},
    10**40,
    1e-320,
]
NUMBER_FRAGMENTS = [*"0159.+-eE df\t_٣", "9" * 9, "9" * 19, "NaN", "Infinity", "0x"]


def corrupt_text(rng, text, fragments):
    for _ in range(rng.randint(0, 2)):
        index = rng.choice([0, len(text), len(text) - 1, rng.randrange(len(text))])
        text = text[:index] + rng.choice(fragments) + text[index + rng.randint(0, 1) :]
    return text


def generate_corrupt_message(rng):
    overrides = {rng.choice([*PAYLOAD_KEYS, "extra"]): rng.choice(EDGE_CASE_VALUES)}
    payload = make_survey_payload(rng.randrange(99), **rng.choice([{}, overrides]))
    return corrupt_text(rng, payload.replace(b'"a":', b'"a": 1, "a":'), JSON_FRAGMENTS)


def generate_corrupt_record(rng):
    def generate_field():
        text = corrupt_text(rng, "27.5", NUMBER_FRAGMENTS)
        return rng.choice([text, text, "", f'"{text}"', f'"{text},""x"""'])

    return ",".join(
        generate_field() if rng.random() < 0.1 else "1.0"
        for _ in range(rng.randint(20, 24))
    )


def parse_decimal(text):
    is_decimal = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def parse_json_number(value):
    return parse_decimal(str(value)) if isinstance(value, (str, float)) else None


def parse_json_object(payload):
    try:
        parsed = json.loads(payload.decode(), parse_int=float, parse_constant=int)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def typed_message(payload):
    fields = parse_json_object(payload)
    parsed_id, *values = (
        parse_json_number((fields or {}).get(key)) for key in PAYLOAD_KEYS
    )
    is_valid_id = (
        parsed_id is not None and parsed_id % 1 == 0 and abs(parsed_id) < 2**53
    )
    values.insert(0, parsed_id if is_valid_id else None)
    return (
        "malformed" if fields is None else "incomplete" if None in values else "ok"
    ), *values


def classify_field(fields, key):
    if fields.get(key) is None:
        return "null_values" if key in fields else "missing"
    if parse_json_number(fields[key]) is None:
        return "unusable"
    return "quoted_numbers" if isinstance(fields[key], str) else "plain_numbers"


def parsed_rating(line):
    fields = line.split("\t")[:4]
    numbers = [
        int(field) for field in fields if re.fullmatch(r"[+-]?\d+", field, re.ASCII)
    ]
    limits = (2**63, 2**63, 2**31, 2**63)
    in_range_values = [
        number for number, limit in zip(numbers, limits) if -limit <= number < limit
    ]
    if len(in_range_values) == 4:
        return "ok", *in_range_values
    return "short" if len(fields) < 4 else "bad_number", *[None] * 4


RNG = random.Random(0)
PAYLOADS = [generate_corrupt_message(RNG) for _ in range(6_000)]
RECORDS = [generate_corrupt_record(RNG) for _ in range(3_000)]
RATING_LINES = [
    corrupt_text(RNG, "12\t345\t4\t1600000000", [*NUMBER_FRAGMENTS, ""])
    for _ in range(3_000)
]


@pytest.fixture(scope="module")
def damaged_dir(spark, tmp_path_factory):
    def to_line_rows(lines):
        return [(line_id, "file", line) for line_id, line in enumerate(lines)]

    sent_at = datetime(2021, 1, 1)
    tables = {
        "survey_messages": [
            (index, 0, sent_at, payload) for index, payload in enumerate(PAYLOADS)
        ],
        "survey_lines": to_line_rows([",".join(ANSWERS), *RECORDS]),
        "rating_lines": to_line_rows(RATING_LINES),
    }
    return write_tables(tmp_path_factory.mktemp("damaged"), tables)


def find_mismatches(inputs, rows, reference_parser):
    return [
        raw
        for raw, row in zip(inputs, rows, strict=True)
        if row[1:] != reference_parser(raw)
    ]


def test_message_parsing_matches_reference(spark, damaged_dir):
    parsed_rows = collect_sorted_rows(
        messages.parse_survey_messages(spark, damaged_dir)
    )
    assert not find_mismatches(PAYLOADS, parsed_rows, typed_message)
    assert min(Counter(row[1] for row in parsed_rows).values()) > 500


def test_id_only_parsing_matches_reference(spark, damaged_dir):
    id_rows = collect_sorted_rows(messages.unseen_messages(spark, damaged_dir))
    assert not find_mismatches(
        PAYLOADS, id_rows, lambda payload: typed_message(payload)[1:2]
    )


def test_csv_parsing_matches_reference(spark, damaged_dir):
    def parse_answers(line):
        fields = [*next(csv.reader([line])), "", ""][: len(ANSWERS)]
        return tuple(parse_decimal(field.strip(" ")) for field in fields)

    parsed_rows = collect_sorted_rows(
        preparation.read_answers(spark, damaged_dir).drop("file_name")
    )
    assert not find_mismatches(RECORDS, parsed_rows, parse_answers)


def test_rating_line_parsing_matches_reference(spark, damaged_dir):
    parsed_rows = collect_sorted_rows(ingest.parse_lines(spark, damaged_dir))
    assert not find_mismatches(RATING_LINES, parsed_rows, parsed_rating)
