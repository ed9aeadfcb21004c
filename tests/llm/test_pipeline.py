"""The five stages in a row, on planted cases. All text is made up for the tests."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

import corpus_pipeline
from foldwise.llm.tokenizer_files import WORD_BPE, tokenizer_path
from foldwise.workspace import materialize
from tests.llm.support import documents, generate_words, add_conflicting_columns


def line(seed, count=30):
    return " ".join(generate_words(seed, count))


def test_each_stage_transforms_previous_stage_output(spark):
    passage = "\n".join(map(line, (1, 2, 3)))
    input_rows = [
        (0, f"{passage}\n{line(4)}"),
        (1, f"{line(5)}\n{passage}"),
        (2, passage),
        (3, line(6, 200)),
        (3, line(6, 200)),
        (4, line(6, 195)),
        (5, " | ".join(generate_words(7, 50))),
        (6, None),
        (7, ""),
        (None, line(8, 20_000)),
    ]
    ids, texts = zip(*input_rows)
    docs = documents(spark, texts, ids, ["a"] * 9 + [None])
    docs = add_conflicting_columns(
        docs, "quality", "deduped", "document", "size", "token_ids"
    )
    input_columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, ""))
        stage_outputs.append(docs.collect())

    id_counts = [Counter(row.doc_id for row in rows) for rows in stage_outputs]
    assert id_counts[0] == Counter([0, 1, 2, 3, 3, 4, None])
    assert id_counts[1] == Counter([0, 1, 3, 3, 4, None])
    assert id_counts[2] == Counter([0, 1, 3, None])
    assert (id_counts[3][0], id_counts[3][3], id_counts[3][None]) == (3, 3, 1)
    assert id_counts[4] == id_counts[3]
    text_by_id = {row.doc_id: row.text for row in stage_outputs[2]}
    assert text_by_id[1] == line(5)
    assert all(row.n_chars == len(row.text) for row in stage_outputs[3])
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    for row in stage_outputs[4]:
        assert (
            row.token_ids
            == tokenizer.encode(text_by_id[row.doc_id], add_special_tokens=False).ids
        )
        assert row.decoded == tokenizer.decode(row.token_ids)


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def run(first_filter, second_filter, resume):
        stages = [("first", lambda _, docs, __: docs.filter(first_filter))]
        stages.append(("second", lambda _, docs, __: docs.filter(second_filter)))
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(
            spark, str(tmp_path), str(tmp_path / "stages"), resume
        )

    documents(spark, ["a", "b", "c"]).write.parquet(str(tmp_path / "documents.parquet"))
    failing_filter = "1 / (n_chars - 1) > 0"
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        run("doc_id > 0", failing_filter, resume=False)
    with pytest.raises(FileExistsError):
        run("doc_id > 0", "doc_id < 2", resume=False)
    assert [
        row.text for row in run(failing_filter, "doc_id < 2", resume=True).collect()
    ] == ["b"]
