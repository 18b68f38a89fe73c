"""End-to-end tests for the corpus pipeline. The corpus and its single toxic term are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

import corpus_pipeline
from nightcatch.llm.corpus import read_table
from nightcatch.sources.workspace import materialize
from tests.llm.texts import apply_random_edits, generate_words, with_conflicting_columns
from tests.support import make_arrow_table, values

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def write_corpus(corpus_dir, docs: list[dict], labels: list[dict]) -> str:
    pq.write_table(
        make_arrow_table(docs, DOCUMENTS_SCHEMA), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, LABELS_SCHEMA), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    texts = [" ".join(generate_words(rng, 100)) for _ in range(100)]
    texts += [" ".join(generate_words(rng, 100) + ["gronk"] * 3) for _ in range(30)]
    texts += [
        texts[0],
        apply_random_edits(rng, texts[1].split(), 1),
        f"{'own words ' * 9}|{texts[2][:300]}",
        None,
        "",
    ]
    texts += [" ".join(generate_words(rng, 5000))]
    rows = [
        {"doc_id": doc_id, "text": text, "source": "b" if doc_id < 5 else "a"}
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        {"doc_id": doc_id, "quality": 1, "toxic": int(doc_id >= 100)}
        for doc_id in range(0, 130, 2)
    ]
    corpus_dir = write_corpus(
        tmp_path, [*rows, rows[7], {"text": "no id " * 40}], labels
    )

    stage_dfs = [with_conflicting_columns(read_table(spark, corpus_dir, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    docs, filtered, deduplicated, trimmed, mixed, packed = stage_dfs

    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    assert values(filtered, "doc_id") == [
        None,
        *range(8),
        *range(7, 100),
        *range(130, 136),
    ]
    assert values(deduplicated, "doc_id") == [None, *range(100), 132, 133, 135]
    assert values(trimmed.where("doc_id = 132"), "text", "n_chars") == [
        (f"{'own words ' * 9}|", 91)
    ]
    assert values(trimmed.where("doc_id < 100"), "doc_id", "text") == list(
        enumerate(texts[:100])
    )
    assert values(mixed.where("source = 'b'"), "doc_id") == sorted([*range(5)] * 3)
    assert mixed.subtract(trimmed).isEmpty()
    assert values(packed.where("piece = 0"), "doc_id") == values(mixed, "doc_id")


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
