"""Small corpora. All of their text is made up for the tests."""

import random

from foldwise.llm.tables import TABLES
from foldwise.sources.tables import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "word",
    "  Two   WORDS \n",
    "It's, they'RE: ''s don't! (a) \"b\" 3.14 x1y22 $5 a$$$ b### c|d",
    "naïve ÉTÉ e\u0301te\u0301 İstanbul ΟΔΟΣ Straße ǅ ﬁne Привет, МИР. café.",
    "no\xa0break \xa0 wide\u3000space \u2028 next\x85line \x1c\x1f zero\u200bwidth \ufeff",
    "日本語のテキスト、漢字𠮷 한국어 한 ไทย 🙂👩‍👩‍👧 \U0010fffd \x00nul\x7f",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <s></s><unk> <0x41> ▁mark ▁ ▁▁ x▁",
    "line\r\nends;\r\n\n\n  indented\n\ttabbed" + " " * 37 + "far" + " " * 16,
    "a" * 301 + " " + "ab" * 200 + " " + "!" * 70 + "." * 33 + " " * 700 + "=" * 500,
]


def generate_words(seed, count):
    """Generate ``count`` words that share no 5-gram with the output of another seed."""
    rng = random.Random(seed)
    return [
        f"w{rng.randrange(10**6)}" if index % 3 else "the" for index in range(count)
    ]


def documents(spark, texts, ids=None, sources=None):
    """Create a documents DataFrame in three partitions, numbered from 0 unless ``ids`` is given."""
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return create_literal_df(spark, rows, TABLES["documents"]).coalesce(3)


def add_conflicting_columns(df, *names):
    """Add columns whose names could collide with an operator's internal columns or be misparsed."""
    extra_exprs = [
        f"'{name}' AS `{name}`" for name in (*names, "row", "values", "a.b c")
    ]
    return df.selectExpr("*", *extra_exprs, "map('k', 1) AS tags")


def assert_no_python_or_cartesian_nodes(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Pandas", "InArrow", "CartesianProduct")
    )
