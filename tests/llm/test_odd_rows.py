"""Repeated rows, ids and columns that clash, and broken tool arguments. All rows are made up for the tests."""

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlake.llm import packing, tool_calls, vector_search
from fleetlake.llm.tokens import Encoder, tokenizer_json


def test_a_vector_that_came_often_takes_one_place(spark):
    rows = [(0, [1.0, 1.0])] + [(1, [5.0, 5.0])] * 15 + [(i, [1.0, float(i)]) for i in range(2, 14)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    found = sorted(vector_search.nearest(table, table.filter("vec_id = 0"), 10).collect(), key=lambda r: r["rank"])
    assert [r.vec_id for r in found] == [13, 12, 11, 10, 1, 9, 8, 7, 6, 5]


def test_rows_that_share_an_id_or_have_none_are_all_packed(spark):
    texts = [(1, "one two"), (1, "three four five"), (None, "six"), (1, "one two")]
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    rows = packing.pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), tokenizer).collect()
    lengths = [len(Encoder(tokenizer).ids(text)) // 4 + 1 for _, text in texts]
    assert sorted(r.length for r in rows) == sorted(lengths)
    assert sorted(r.offset for r in rows if r.sequence_id == rows[0].sequence_id)[0] == 0


@pytest.mark.parametrize("arguments, status", [
    ('{"n": 1e999}', "invalid_arguments"), ('{"n": NaN}', "invalid_arguments"), ('{"t": "\\ud800"}', "invalid_arguments"),
    ("[" * 100_000, "invalid_arguments"), ('{"t": 1}', "ok"), ('{"t": "x"}', "ok"), ('{"t": []}', "invalid_arguments"),
    (None, "ok"), ('{"u": 5}', "ok"), ('{"n": 2.0}', "ok"), ('{"n": 2.5}', "invalid_arguments")])
def test_odd_arguments_have_a_status(spark, arguments, status):
    schema = {"properties": {"n": {"type": "integer"}, "t": {"type": ["string", "integer"]}, "u": {"type": "quaternion"}}}
    calls = spark.createDataFrame([(1, 1, "a", "tool", arguments, [])],
                                  "conv_id long, turn int, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, 2, "a", "done")], "conv_id long, turn int, call_id string, content string")
    row = tool_calls.link_tool_calls(calls, results, spark.createDataFrame([("tool", json.dumps(schema))], "tool string, schema string")).first()
    assert row.status == status and json.loads(row.message)["id"] == "a"


def test_pipeline_stages_keep_columns_and_clean_documents(spark, base, tmp_path):
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    docs = docs.withColumns({"score": F.lit("own"), "id": F.lit(7), "n_words": F.lit("few"), "component_id": F.lit(1)})
    shutil.copy(os.path.join(base, "benchmark.parquet"), tmp_path)
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, str(tmp_path))
        assert after.schema.names == docs.schema.names, name
        after = corpus_pipeline.stored(after, name)
        assert 0.5 * before.count() < after.count() <= before.count(), name
        assert after.filter("score <> 'own' or id <> 7 or n_words <> 'few'").isEmpty(), name
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, before, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == before.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").isEmpty()
