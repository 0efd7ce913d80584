"""Records of large CSV files, read by many tasks at once.

Spark can cut a file at line feeds, but not tell whether a cut lies inside a
quoted field. So each stretch of a file is first read as if it began outside
quotes and as if it began inside, which gives a map from either state to the
one at its end. The maps of all stretches compose in order, one small row for
each, and tell where every stretch really begins. A second pass then splits
all stretches side by side. Records that reach over a cut are put together
from their pieces.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.session import shared_root, ship_once
from martlane.sources.csvfiles import FIELD_LIMIT

BATCH_RECORDS = 4096
STRETCH = ["path", "start"]
END = pa.struct([("inside", pa.bool_()), ("records", pa.int64()), ("line", pa.int64())])


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is open at the end of ``line``, given whether one was at its start."""
    if '"' not in line:
        return inside
    at = 0
    while True:
        if inside:
            at = line.find('"', at) + 1
            if not at:
                return True
            if line.startswith('"', at):
                at += 1
                continue
            inside = False
        elif line.startswith('"', at):
            inside, at = True, at + 1
            continue
        # The rest of the field is plain text, quotes included.
        at = line.find(",", at) + 1
        if not at:
            return False


def split_record(text: str) -> list[str] | None:
    """The fields of one record, or None if it is no CSV."""
    csv.field_size_limit(FIELD_LIMIT)
    try:
        return next(csv.reader(io.StringIO(text, newline="")))
    except csv.Error:
        return None


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """The lines of each stretch in order; a task reads one stretch after the other."""
    rows = ((key, line) for b in batches for *key, line in zip(*(b.column(c).to_pylist() for c in (*STRETCH, "value")), strict=True))
    held = next(rows, None)
    while held:
        current = held[0]

        def lines() -> Iterator[str]:
            nonlocal held
            while held and held[0] == current:
                yield held[1]
                held = next(rows, None)

        yield tuple(current), lines()


class Place:
    """Where reading is: in a quoted field or not, and which record began last, on which line."""

    def __init__(self, inside: bool = False, lines: int = 0, records: int = 0, line: int = 0) -> None:
        self.inside, self.lines, self.records, self.line = inside, lines, records, line

    def read(self, line: str) -> bool:
        """Go past one line; tells whether a record begins on it. Blank lines hold none."""
        self.lines += 1
        begins = not self.inside and line not in ("", "\r")
        if begins:
            self.records += 1
            self.line = self.lines
        self.inside = ends_inside(line, self.inside)
        return begins


def _mapped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, lines in _stretches(batches):
        outside, inside = Place(), Place(inside=True)
        for line in lines:
            outside.read(line)
            inside.read(line)
        ends = [pa.array([(p.inside, p.records, p.line)], END) for p in (outside, inside)]
        counted = [pa.array([key[0]]), pa.array([key[1]], pa.int64()), pa.array([outside.lines], pa.int64())]
        yield pa.RecordBatch.from_arrays(counted + ends, [*STRETCH, "lines", "outside", "inside"])


def _places(rows: Iterable) -> dict[tuple[str, int], tuple[bool, int, int, int]]:
    """Compose the stretches' maps, in order, to the place where each begins."""
    found, path, now = {}, None, Place()
    for row in rows:
        if row.path != path:
            path, now = row.path, Place()
        found[row.path, row.start] = (now.inside, now.lines, now.records, now.line)
        end = row.inside if now.inside else row.outside
        line = now.lines + end.line if end.records else now.line
        now = Place(end.inside, now.lines + row.lines, now.records + end.records, line)
    return found


PIECES = "path string, record_no long, line long, fields array<string>, start long, text string"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``record_no`` (0 is the header), ``line`` on which the record
    starts (from 1) and ``fields`` of every record of one or more UTF-8 files.

    Fields, quotes and blank lines are as in :func:`csvfiles.records`; lines
    end in a line feed, with or without a carriage return. A record that is no
    CSV has NULL fields. A file may be of any size, a record has to fit in
    memory. The driver holds one small row for each stretch of
    ``spark.sql.files.maxPartitionBytes``.
    """
    shared_root(spark)
    ship_once(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value"
    )
    end = "struct<inside: boolean, records: long, line: long>"
    maps = lines.mapInArrow(_mapped, f"path string, start long, lines long, outside {end}, inside {end}")
    places = spark.sparkContext.broadcast(_places(maps.orderBy(*STRETCH).toLocalIterator()))

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["path", "record_no", "line", "fields", "start", "text"]
        types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int64(), pa.string()]
        done: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = [pa.array(x, t) for x, t in zip(zip(*done, strict=True), types, strict=True)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for (file, start), own in _stretches(batches):
            place = Place(*places.value[file, start])
            # Lines before the first record belong to one that began in an earlier stretch.
            whole, text = not place.inside, []
            number, first = place.records - 1, place.line
            for line in own:
                was_inside = place.inside
                if place.read(line):
                    number, first = place.records - 1, place.line
                elif not was_inside:
                    continue
                text.append(line)
                if not place.inside:
                    joined = "\n".join(text)
                    done.append((file, number, first, split_record(joined), None, None) if whole else (file, number, first, None, start, joined))
                    whole, text = True, []
                    if len(done) >= BATCH_RECORDS:
                        yield batch()
            if text:
                done.append((file, number, first, None, start, "\n".join(text)))
        if done:
            yield batch()

    found = lines.mapInArrow(split, PIECES).checkpoint()
    whole = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "text"))), lambda x: x["text"]), "\n")
    cut = found.where("start is not null").groupBy("path", "record_no", "line").agg(whole.alias("text"))

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fields = pa.array(map(split_record, b.column("text").to_pylist()), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*b.columns[:3], fields], ["path", "record_no", "line", "fields"])

    joined = cut.mapInArrow(parse, "path string, record_no long, line long, fields array<string>")
    return found.where("start is null").select(*joined.columns).unionByName(joined)
