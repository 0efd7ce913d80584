import pytest

from martlane.operators.transforms import filter_like, flatten_structs, select_columns, union_by_name


def test_flatten_nested_objects_and_keep_arrays(spark):
    df = spark.createDataFrame(
        [(1, ("w", ("s1",)), [1, 2])],
        "id bigint, ext struct<web:string, show:struct<id:string>>, tags array<bigint>",
    )
    flat = flatten_structs(df)
    assert flat.columns == ["id", "ext.web", "ext.show.id", "tags"]
    assert tuple(flat.collect()[0]) == (1, "w", "s1", [1, 2])
    assert tuple(select_columns(flat, ["ext.show.id", "id"]).collect()[0]) == ("s1", 1)


def test_select_unknown_column_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "a bigint")
    with pytest.raises(ValueError, match="unknown"):
        select_columns(df, ["a", "b"])


def test_union_by_name_fills_missing_with_null(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id bigint, name string")
    b = spark.createDataFrame([("y", 2)], "name string, id bigint")
    c = spark.createDataFrame([(3,)], "id bigint")
    rows = sorted(map(tuple, union_by_name([a, b, c]).collect()), key=str)
    assert rows == sorted([(1, "x"), (1, "x"), (2, "y"), (3, None)], key=str)


def test_filter_like_keeps_whole_rows(spark):
    df = spark.createDataFrame([("a Café", "d1"), (None, "Café"), ("cafe", "d3")], "name string, description string")
    assert [tuple(r) for r in filter_like(df, "name", "Café").collect()] == [("a Café", "d1")]
