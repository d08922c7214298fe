"""Table store: creation, evolution, refused type changes, overwrite and compaction."""

import uuid

import pytest
from pyspark.sql import functions as F

from strata.sources.tables import SchemaEvolutionError, TableStore, fits
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StringType


def store(spark, scratch):
    return TableStore(spark, scratch, prefix=f"t{uuid.uuid4().hex[:8]}_")


def test_append_adds_columns_and_fills_nulls(spark, scratch):
    s = store(spark, scratch)
    s.append_evolve(spark.createDataFrame([(1, "a")], "id int, x string"), "raw", "T")
    s.append_evolve(spark.createDataFrame([(2, 2.5)], "id int, y double"), "raw", "t")
    s.append_evolve(spark.createDataFrame([(1, "a")], "id int, x string"), "RAW", "t")
    out = s.read("raw", "t")
    assert out.columns == ["id", "x", "y"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, "a", None), (2, None, 2.5), (1, "a", None)], key=str)


def test_append_refuses_lossy_types_and_leaves_table(spark, scratch):
    s = store(spark, scratch)
    s.append_evolve(spark.createDataFrame([(1,)], "q int"), "raw", "t")
    with pytest.raises(SchemaEvolutionError):
        s.append_evolve(spark.createDataFrame([(2.5,)], "q double"), "raw", "t")
    assert [r.q for r in s.read("raw", "t").collect()] == [1]


def test_fits():
    assert fits(IntegerType(), LongType()) and fits(IntegerType(), DoubleType())
    assert not fits(DoubleType(), IntegerType()) and not fits(LongType(), IntegerType())
    assert not fits(StringType(), IntegerType()) and fits(IntegerType(), DecimalType(12, 2))


def test_overwrite_keeps_union_of_columns(spark, scratch):
    s = store(spark, scratch)
    s.overwrite(spark.createDataFrame([(1, "a", False)], "id int, x string, legacy boolean"), "silver", "t")
    s.overwrite(spark.createDataFrame([(2, "b", "new")], "id int, x string, z string"), "silver", "t", keep_columns=True)
    out = s.read("silver", "t")
    assert out.columns == ["id", "x", "legacy", "z"]
    assert [tuple(r) for r in out.collect()] == [(2, "b", None, "new")]


def test_overwrite_reading_itself(spark, scratch):
    s = store(spark, scratch)
    s.overwrite(spark.range(10).withColumnRenamed("id", "n"), "g", "t")
    s.overwrite(s.read("g", "t").where(F.col("n") < 3), "g", "t")
    assert sorted(r.n for r in s.read("g", "t").collect()) == [0, 1, 2]


def test_compact_keeps_rows(spark, scratch):
    s = store(spark, scratch)
    s.overwrite(spark.range(1000).repartition(50), "raw", "many")
    before = sorted(r.id for r in s.read("raw", "many").collect())
    files = s.compact("raw", "many", target_bytes=1 << 27)
    assert files == 1
    assert len(s.read("raw", "many").inputFiles()) == 1
    assert sorted(r.id for r in s.read("raw", "many").collect()) == before
