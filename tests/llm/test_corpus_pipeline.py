"""The stages of the corpus pipeline on odd rows. All texts are made up for the tests."""

import pytest

import corpus_pipeline as pipeline

LONG = " ".join(f"word{n}" for n in range(40))
ROWS = [  # one id with two texts, repeated rows, no text, no words
    (1, LONG, "a", 7.5), (1, LONG, "a", 7.5), (1, "another text of its own with more than five words", "b", 1.0),
    (2, LONG + " more", None, 2.0), (3, None, "c", None), (4, "", "c", None), (None, "a text without an id, which is clean and stays", None, 3.0),
]
SCHEMA = "doc_id long, text string, lang string, score double"


@pytest.fixture()
def source(spark, scratch):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    passage = spark.createDataFrame([(1, "own with more than five"), (2, None)], "item_id long, text string")
    passage.write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_each_stage_takes_odd_rows_and_none(spark, source, name, stage):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    out = stage(spark, docs, source)
    assert out.columns[:4] == docs.columns
    assert stage(spark, docs.where("false"), source).count() == 0
    others = {tuple(r[i] for i in (0, 2, 3)) for r in out.collect()}
    assert others <= {(r[0], r[2], r[3]) for r in ROWS}  # other columns stay as they were, a score included
    assert out.where("text is null").count() == 1
    if name == "near duplicates":
        assert out.count() == len(ROWS) - 2 and out.where("text like 'word0 %'").count() == 1
    else:
        assert out.count() == len(ROWS)
    if name == "benchmark decontamination":
        assert out.where("text = 'another text of its  words'").count() == 1


def test_all_stages_in_a_row(spark, source):
    out = pipeline.run(spark, source)
    assert out.count() == len(ROWS) - 2
    assert out.where("coalesce(text, '') <> '' and size(token_ids) = 0").count() == 0
