import pytest
from pyspark.sql import functions as F

from martlane.operators.upsert import as_duplicate_match, conflicting_keys, upsert
from martlane.plans.marts import merge_into_table
from martlane.sources.tables import TableStore

SCHEMA = "id bigint, label string, qty bigint"


def _merge(spark, target, source, update=("qty",)):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    return sorted(map(tuple, upsert(t, s, ["id"], list(update)).collect()), key=str)


def test_target_only_row_stays(spark):
    assert _merge(spark, [(1, "keep", 1)], []) == [(1, "keep", 1)]


def test_match_replaces_measure_and_keeps_label(spark):
    assert _merge(spark, [(2, "old", 2)], [(2, "new", 20)]) == [(2, "old", 20)]


def test_source_null_overwrites(spark):
    assert _merge(spark, [(3, "old", 3)], [(3, "new", None)]) == [(3, "old", None)]


def test_duplicate_target_keys_each_update(spark):
    assert _merge(spark, [(4, "a", 4), (4, "b", 4)], [(4, "new", 40)]) == [(4, "a", 40), (4, "b", 40)]


def test_duplicate_new_keys_all_inserted(spark):
    assert _merge(spark, [], [(5, "x", 5), (5, "y", 6)]) == [(5, "x", 5), (5, "y", 6)]


def test_null_keys_never_match(spark):
    got = _merge(spark, [(None, "t", 9)], [(None, "s", 9), (None, "s2", 9)])
    assert got == [(None, "s", 9), (None, "s2", 9), (None, "t", 9)]


def test_update_all_columns(spark):
    assert _merge(spark, [(1, "old", 1)], [(1, "new", 2)], update=("label", "qty")) == [(1, "new", 2)]


def test_duplicate_matched_key_raises(spark):
    t = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    s = spark.createDataFrame([(1, "a", 2), (1, "b", 3)], SCHEMA)
    with pytest.raises(Exception) as info:
        upsert(t, s, ["id"], ["qty"]).collect()
    dup = as_duplicate_match(info.value)
    assert dup is not None and dup.key == "1"


def test_duplicate_check_survives_column_pruning(spark):
    t = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    s = spark.createDataFrame([(1, "a", 2), (1, "b", 3)], SCHEMA)
    with pytest.raises(Exception):
        upsert(t, s, ["id"], ["qty"]).select("label").count()


def test_failed_merge_keeps_stored_target(spark, scratch):
    store = TableStore(spark, scratch)
    schema = spark.createDataFrame([], SCHEMA).schema
    store.overwrite(spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA), "db", "t", schema)
    key = merge_into_table(store, "db", "t", schema, spark.createDataFrame([(1, "x", 5), (1, "y", 6)], SCHEMA), ["id"], ["qty"])
    assert key == "1"
    assert sorted(map(tuple, store.open("db", "t").collect())) == [(1, "a", 1), (2, "b", 2)]


def test_merging_twice_with_unique_keys_is_idempotent(spark, scratch):
    store = TableStore(spark, scratch)
    schema = spark.createDataFrame([], SCHEMA).schema
    src = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "n", 1)], SCHEMA)
    merge_into_table(store, "db", "t", schema, src.filter(F.col("id").isNotNull()), ["id"], ["qty"])
    once = sorted(map(tuple, store.open("db", "t").collect()), key=str)
    merge_into_table(store, "db", "t", schema, src.filter(F.col("id").isNotNull()), ["id"], ["qty"])
    assert sorted(map(tuple, store.open("db", "t").collect()), key=str) == once


def test_conflicting_keys(spark):
    t = spark.createDataFrame([(1, "a", 1), (1, "b", 1), (2, "c", 1), (None, "n", 1)], SCHEMA)
    s = spark.createDataFrame([(1, "x", 1), (1, "y", 1), (3, "z", 1), (3, "w", 1), (None, "a", 1), (None, "b", 1)], SCHEMA)
    assert [tuple(r) for r in conflicting_keys(t, s, ["id"]).collect()] == [(1, 2, 2)]


def test_hot_target_key_is_updated_in_every_row(spark):
    target = [(7, f"t{i}", 1) for i in range(40)] + [(8, "x", 1), (None, "n", 1)]
    source = [(7, "new", 70), (9, "ins", 9)]
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    out = sorted(map(tuple, upsert(t, s, ["id"], ["qty"]).collect()), key=str)
    want = sorted([(7, f"t{i}", 70) for i in range(40)] + [(8, "x", 1), (None, "n", 1), (9, "ins", 9)], key=str)
    assert out == want


def test_hot_target_key_with_duplicate_source_rows_fails(spark):
    t = spark.createDataFrame([(7, f"t{i}", 1) for i in range(20)], SCHEMA)
    s = spark.createDataFrame([(7, "a", 1), (7, "b", 2)], SCHEMA)
    with pytest.raises(Exception) as info:
        upsert(t, s, ["id"], ["qty"]).collect()
    assert as_duplicate_match(info.value).key == "7"
