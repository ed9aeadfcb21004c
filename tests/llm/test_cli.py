"""End-to-end tests for the corpus CLI commands. All text, pages and turns are synthetic."""

from itertools import count

import pytest
from sentencepiece import SentencePieceProcessor

from foldwise.llm.cli import main
from foldwise.llm.tables import TABLES
from foldwise.llm.tokenizer_files import PIECE_BPE, WORD_BPE, tokenizer_path
from foldwise.sources.tables import create_literal_df
from tests.llm.support import documents, generate_words
from tests.support import collect_sorted_rows

ARTICLE = " ".join(generate_words(0, 60))


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes a DataFrame, runs a CLI command on it and reads the output."""
    paths = (str(tmp_path / f"table{index}") for index in count())

    def run_command(command, df, *args):
        input_path, output_path = next(paths), next(paths)
        df.write.parquet(input_path)
        assert main(["--save", output_path, command, input_path, *map(str, args)]) == 0
        return spark.read.parquet(output_path)

    return run_command


def test_extract_output_feeds_quality_filter_and_dedup(spark, run):
    rows = [(1, None, f"<nav>Home</nav><p>{ARTICLE}"), (2, None, "<p>Too short")]
    rows.append((3, None, f"<p>{ARTICLE} and more"))
    extracted_df = run("extract", create_literal_df(spark, rows, TABLES["pages"]))
    filtered_df = run("filter-quality", extracted_df)
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,), (3,)]
    deduped_df = run("dedup-documents", filtered_df, "--threshold", 0.9)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [(1, ARTICLE)]


def test_filter_urls_reads_rules_from_csv(spark, run, tmp_path):
    rules_path = tmp_path / "rules.csv"
    rules_path.write_text("action,host,path\nblock,bad.test,\nallow,bad.test,/open\n")
    rows = [(1, "http://bad.test/a", None), (2, "http://bad.test/open", None)]
    classified_df = run(
        "filter-urls", create_literal_df(spark, rows, TABLES["pages"]), rules_path
    )
    assert collect_sorted_rows(classified_df, "page_id", "verdict") == [
        (1, "block"),
        (2, "allow"),
    ]


def test_applies_window_size_and_report_options(spark, run):
    docs = documents(spark, ["a\nb", "b\nc", "a"])
    assert collect_sorted_rows(run("dedup-lines", docs, "--width", 1), "text") == [
        ("a\nb",),
        ("c",),
    ]
    report = run("dedup-lines", docs, "--width", 1, "--report")
    assert collect_sorted_rows(report.select("doc_id", "deduped.n_removed_lines")) == [
        (0, 0),
        (1, 1),
        (2, 1),
    ]
    fingerprinted_df = run("fingerprint", docs, "--gram", 1, "--window", 1)
    assert collect_sorted_rows(
        fingerprinted_df.selectExpr("doc_id", "size(fingerprint)")
    ) == [(0, 2), (1, 2), (2, 1)]


def test_mix_includes_only_named_sources(spark, run):
    docs = documents(spark, ["one", "two", "three"], sources=["a", "b=c", "unnamed"])
    assert collect_sorted_rows(run("mix", docs, "a=2", "b=c=1"), "doc_id") == [
        (0,),
        (0,),
        (1,),
    ]


def test_format_chats_sets_loss_span_for_custom_role(spark, run):
    rows = [(1, 0, "user", "Hi"), (1, 1, "bot", "Ho")]
    turns = create_literal_df(spark, rows, TABLES["conversations"])
    [example] = run("format-chats", turns, "--role", "bot").collect()
    assert example.text[example.loss_start : example.loss_end] == "Ho"


def test_encode_decode_and_count_commands(spark, run):
    docs = documents(spark, ["Two Words"])
    vocab_path = tokenizer_path(WORD_BPE)
    decoded_df = run("decode", run("encode", docs, vocab_path, "--packed"), vocab_path)
    assert decoded_df.first().text.replace("</w>", " ").split() == ["two", "words"]
    model_path = tokenizer_path(PIECE_BPE)
    expected = SentencePieceProcessor(model_file=model_path).encode("Two Words")
    assert run("count", docs, model_path).first().n_tokens == len(expected)
