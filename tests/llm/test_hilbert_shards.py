from __future__ import annotations

import numpy as np
import pytest

from crease.llm import hilbert_shards as shards


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_and_moves_one_step_at_a_time(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(2 ** bits)] * dimensions), axis=-1).reshape(-1, dimensions)
    index = shards.curve_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_gapless(make_docs, spark):
    docs = make_docs([None if i % 7 == 0 else "w" * (i % 50) for i in range(203)])
    docs = docs.selectExpr("doc_id", "length(text) size", "if(doc_id % 5 = 0, null, lang) lang", "source", "1 extra")
    docs = docs.unionByName(docs.where("doc_id < 3"))
    rows = shards.assign_shards(docs, "doc_id", shards.DIMENSIONS).collect()
    assert len(rows) == 206
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(8)]
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(s == list(range(len(s))) for s in slots)


def test_files_are_narrow_in_several_dimensions(spark, tmp_path):
    docs = spark.range(4000).selectExpr("id % 64 a", "id div 64 b")
    shards.write_shards(docs, str(tmp_path / "out"), ("a", "b"), 16)
    spark.read.parquet(str(tmp_path / "out")).createOrReplaceTempView("sharded")
    rows = spark.sql("select max(a) - min(a) a, max(b) - min(b) b from sharded group by input_file_name()").collect()
    assert len(rows) >= 12 and np.mean([r["a"] for r in rows]) < 32 and np.mean([r["b"] for r in rows]) < 32


def test_strings_with_a_common_start_get_cells_of_their_own(spark):
    docs = spark.range(1600).selectExpr("id", "if(id % 2 = 0, null, concat('https://host', lpad(id % 16, 2, '0'), '.example')) source")
    rows = shards.with_curve(docs, ("source",)).select("source", "curve").distinct().collect()
    cells = {r["source"]: r["curve"] for r in rows}
    assert len(rows) == 9 and len(set(cells.values())) == 9
    named = sorted(s for s in cells if s)
    assert [cells[s] for s in named] == sorted(cells[s] for s in named) and cells[None] < cells[named[0]]


def test_few_or_no_rows(spark):
    few = spark.range(3).selectExpr("id doc_id", "id size", "'x' lang", "'y' source")
    assert sorted(r["slot"] for r in shards.assign_shards(few, "doc_id", shards.DIMENSIONS).collect()) == [0, 0, 0]
    assert shards.assign_shards(few.limit(0), "doc_id", shards.DIMENSIONS).count() == 0
