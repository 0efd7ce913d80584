"""One large CSV file cut anywhere gives the records that reading it whole does."""

import csv
import io
import random

import pytest

from martlane import schemas
from martlane.plans import handoff
from martlane.session import new_run_dir
from martlane.sources import api, largecsv
from martlane.sources.tables import TableStore


def awkward_csv(seed, records=300):
    """Made-up fields with quotes, commas and line feeds, some not quoted as they should be."""
    draw = random.Random(seed)
    parts = ["a", '""', ",", "\n", "é", " ", "\r\n", "long " * 30]
    fields = lambda: [draw.choice(['"' + "".join(draw.choices(parts, k=draw.randint(0, 6))) + '"', "", "x", 'a"b', '"q"r', " s"]) for _ in range(3)]
    return "\n".join(["a,b,c", *(",".join(fields()) for _ in range(records)), "", '"last,one"']) + "\n"


@pytest.mark.parametrize(("seed", "cut"), [(1, 37), (2, 200), (3, 10**8)])
def test_cuts_change_no_record(spark, tmp_path, seed, cut):
    text = awkward_csv(seed)
    (tmp_path / "large.csv").write_bytes(text.encode())
    (tmp_path / "other.csv").write_bytes(b"a\n1\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(cut))
    try:
        rows = largecsv.read_records(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    reader = csv.reader(io.StringIO(text, newline=""))
    expected, line = [], 1
    for fields in reader:
        if fields:
            expected.append((len(expected), line, fields))
        line = reader.line_num + 1
    assert sorted((r.record_no, r.line, r.fields) for r in rows if r.path.endswith("large.csv")) == expected
    assert sorted((r.record_no, r.line, r.fields) for r in rows if r.path.endswith("other.csv")) == [(0, 1, ["a"]), (1, 2, ["1"])]


def test_bad_records_are_set_aside(spark):
    columns = schemas.EPISODE_COLUMNS
    good = ("e1", 'say "hi",\nthen go', None, "2021-02-03", "5", "pt", "TRUE", "episode")
    rows = [(2, *good), (1, "e0", "", "two\nlines", "2021", "5.0", "pt", "no", "episode"), (3, *good)]
    records = spark.createDataFrame(rows, "n int, " + ", ".join(f"{c} string" for c in columns))
    store, path = TableStore(spark, new_run_dir(spark, "handoff-test")), new_run_dir(spark, "handoff-test")
    handoff.write_handoff(records, path, columns, ["n"])
    found = {r.record: r for r in handoff.load_handoff(store, path).collect()}
    assert [(found[k].line, found[k].id, found[k].bad_column) for k in (1, 2, 3)] == [
        (2, "e0", "release_date"), (4, "e1", None), (6, "e1", None)
    ]
    assert (found[1].name, found[1].duration_ms, found[1].language) == (None, None, "pt")
    assert found[2].name == 'say "hi",\nthen go'
    assert store.open("podcasts", "episodes").count() == 2
    assert store.open("podcasts", "handoff_quarantine").first()[1:] == (2, "release_date", "2021")


def test_handed_over_episodes_load_as_fetched(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    pages, requests = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("api_pages", "api_requests"))
    fetched = sorted(api.episode_records(pages, requests).collect(), key=lambda r: (r.page_id, r.pos))
    loaded = handoff.episode_handoff_load(spark, folder).orderBy("record").collect()
    assert [r.record for r in loaded] == list(range(1, len(fetched) + 1))
    line = 2
    for before, after in zip(fetched, loaded, strict=True):
        assert after.line == line
        line += 1 + sum((before[c] or "").count("\n") for c in ("id", "name", "description", "language", "type"))
        # A number that came as text fits here, since a CSV file has nothing but text.
        for c in schemas.EPISODE_COLUMNS if before.reason is None else ["id", "name", "description", "language", "type"]:
            assert after[c] == (before[c] if before[c] != "" else None)
        if before.reason is None:
            assert after.bad_column is None
    assert any(r.bad_column == "release_date" for r in loaded)
