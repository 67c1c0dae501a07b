"""Every stage of the corpus pipeline on made-up odd rows."""

from __future__ import annotations

import corpus_pipeline
import pytest

STAGES = dict(corpus_pipeline.STAGES)
#: Columns that the stages' operators also use.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, size string,"
          " copies string, kept string, row string")
LONG = " ".join(f"word{n % 89} item{n}" for n in range(12_000))
TEXTS = {1: None, 2: "", 3: " ", 4: "a b  c d e", 5: "a b c\td e", 6: LONG, 7: LONG + " end", 8: "another text", None: "no id"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(n, n % 2, 0) for n in range(9)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, None, "s" if n != 8 else None, None, *["own"] * 5) for n, text in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.mark.parametrize("name", STAGES)
def test_stage_takes_odd_rows(spark, docs, tables, name):
    made = STAGES[name](spark, docs, tables)
    assert made.columns[:len(SCHEMA.split(","))] == docs.columns
    rows = made.collect()
    assert all(r.text == TEXTS[r.doc_id] and r[5:10] == ("own",) * 5 for r in rows)
    ids = {r.doc_id for r in rows}
    if name == "duplicates":
        assert ids == {1, 3, 4, 6, 7, 8, None} and len(rows) == 7
    if name == "copies":
        assert ids == {1, 4, 6, 8, None}
    if name == "pieces":
        assert len(rows) == len(TEXTS) + 1


@pytest.mark.parametrize("name", STAGES)
def test_stage_takes_an_empty_table(spark, docs, tables, name):
    assert STAGES[name](spark, docs.where("false"), tables).count() == 0
