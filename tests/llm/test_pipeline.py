"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tests.llm.conftest import odd_rows, prose, rows_of, SCHEMA

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR does not hold the vocabulary")


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    return folder


def test_every_stage_takes_effect(spark, scratch_dir):
    rng = random.Random(1)
    menu, passage = prose(rng, 6), prose(rng, 40)
    texts = [f"{menu}\n{prose(rng, 150)}" for _ in range(60)]
    near = prose(rng, 300)
    texts += [near, near + " end", "9 8 7", f"{passage} {prose(rng, 50)}", f"{prose(rng, 50)} {passage}"]
    folder = write(spark, scratch_dir, rows_of(texts) + [(100 + i, f"{menu}\n{prose(rng, 90)}", "en", f"s{i}", 1) for i in range(12)])
    docs = spark.read.parquet(folder + "/documents.parquet")
    columns, seen = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), SCHEMA)
        assert docs.columns == columns
        seen.append({r["doc_id"]: r["text"] for r in docs.collect()})
    language, lines, near, passages = seen
    assert 63 not in language and len(language) == len(texts) + 11
    assert all(menu not in t for t in lines.values()) and lines.keys() == language.keys()
    assert near.keys() == lines.keys() - {62}
    assert passage in passages[64] and passage not in passages[65]
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.collect()} == passages.keys()


def test_odd_rows_and_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, str(tmp_path / "odd"), odd_rows())).count() > 5
    assert corpus_pipeline.run(spark, write(spark, str(tmp_path / "none"), [])).count() == 0
