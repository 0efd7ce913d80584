"""Plan checks: no Python in rollups or merges, pushdown and pruning reach the scan."""

import datetime as dt

from martlane import schemas
from martlane.functions.text import contains_phrase
from martlane.operators.rollups import rollup
from martlane.operators.upsert import upsert

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _facts(spark, scratch):
    rows = [("f", 1, 3, "B", 1, "L", dt.date(2017, 1, 5), 10), ("f", 2, 4, "C", 2, "M", None, 1)]
    path = f"{scratch}/facts"
    spark.createDataFrame(rows, schemas.SALES).write.parquet(path)
    return spark.read.parquet(path)


def test_rollup_is_two_step_aggregate_with_pruned_scan(spark, scratch):
    plan = _plan(rollup(_facts(spark, scratch), "by_month"))
    assert not any(n in plan for n in PYTHON_NODES)
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<sale_date:date,qty:bigint>" in plan


def test_merge_joins_the_target_to_one_row_per_source_key(spark, scratch):
    facts = _facts(spark, scratch)
    target = spark.createDataFrame([], schemas.SALES_BY_BRAND_MONTH)
    plan = _plan(upsert(target, rollup(facts, "by_brand_month"), ["id"], ["qty"]))
    assert not any(n in plan for n in PYTHON_NODES)
    # a left join can be split where one key holds very many target rows; a
    # full outer join, a window or a random salt could not
    assert "LeftOuter" in plan and "LeftAnti" in plan
    assert not any(n in plan for n in ("FullOuter", "Window", "rand(", "CartesianProduct", "BroadcastNestedLoop"))


def test_phrase_filter_reaches_the_scan(spark, scratch):
    path = f"{scratch}/eps"
    spark.createDataFrame([("e1", "Vila Ébano"), ("e2", "x")], "id string, name string").write.parquet(path)
    df = spark.read.parquet(path).filter(contains_phrase("name", "Vila Ébano")).select("id")
    plan = _plan(df)
    assert "StringContains(name,Vila Ébano)" in plan


def _shuffle_outputs(df):
    """Output column names of every shuffle exchange in the physical plan."""
    found = []

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            walk(node.executedPlan())
            return
        if "ShuffleExchange" in node.nodeName() or node.nodeName() == "Exchange":
            out = node.output()
            found.append([out.apply(i).name() for i in range(out.size())])
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(df._jdf.queryExecution().executedPlan())
    return found


def test_episode_dedup_shuffle_carries_typed_records_not_bodies(spark, scratch):
    import datetime as dt
    import json

    from martlane.sources import api

    body = json.dumps({"items": [{"id": "e1", "name": "n", "images": [{"url": "x"}]}], "next": None})
    pages_path, reqs_path = f"{scratch}/pages", f"{scratch}/reqs"
    spark.createDataFrame(
        [(i, 1, i, f"u{i}", 200, dt.datetime(2020, 1, 1), body) for i in range(4)],
        "page_id bigint, request_id bigint, page_no bigint, url string, status bigint, fetched_at timestamp, body string",
    ).repartition(4).write.parquet(pages_path)
    spark.createDataFrame([(1, "episodes", "s")], "request_id bigint, kind string, show_id string").write.parquet(reqs_path)
    # one small file per scan task; without broadcasts the requests' join shuffles too
    settings = {"spark.sql.files.maxPartitionBytes": "256", "spark.sql.autoBroadcastJoinThreshold": "10m"}
    previous = {k: spark.conf.get(k) for k in settings}
    try:
        for threshold in ("10m", "-1"):
            for k, v in (settings | {"spark.sql.autoBroadcastJoinThreshold": threshold}).items():
                spark.conf.set(k, v)
            pages, reqs = spark.read.parquet(pages_path), spark.read.parquet(reqs_path)
            for step in (api.episode_records, api.episode_links, api.episode_field_violations):
                outputs = _shuffle_outputs(step(pages, reqs))
                assert outputs, "expected a shuffle to pick each URL's earliest response"
                assert all("body" not in cols for cols in outputs)
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
