"""Find very many phrases in one pass over each text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.session import ship_once

#: Characters of phrases that one automaton holds; each takes up to about 100 bytes in a worker.
MOST_CHARACTERS = 2_000_000


def find_phrases(rows: DataFrame, text: str, phrases: DataFrame, most: int = MOST_CHARACTERS) -> DataFrame:
    """``rows`` with a column ``phrase``: one row per row and phrase that its text contains.

    ``phrases`` has one column. Text must match exactly, also inside a word;
    phrases may overlap; each counts once per row. Null and empty phrases find
    nothing, and nothing is found in null texts. All phrases are searched for
    at once by an automaton sent to every task. Phrases of more than ``most``
    characters in total are dealt to several automata, each with a pass of its own.
    """
    wanted = phrases.toDF("phrase").where("phrase <> ''").distinct()
    total = wanted.agg(F.sum(F.length("phrase"))).first()[0] or 0
    share = F.pmod(F.xxhash64("phrase"), F.lit(total // most + 1))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", phrase string"
    ship_once(rows.sparkSession)
    found = None
    for k in range(total // most + 1):
        own = [r.phrase for r in wanted.where(share == k).toLocalIterator()]
        part = rows.mapInArrow(_search(text, rows.sparkSession.sparkContext.broadcast(own)), schema)
        found = part if found is None else found.unionByName(part)
    return found


def _search(text: str, phrases) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for phrase in phrases.value:
            automaton.add_word(phrase, phrase)
        if not len(automaton):
            return
        automaton.make_automaton()
        for batch in batches:
            at, names = [], []
            for row, value in enumerate(batch.column(text).to_pylist()):
                own = {phrase for _, phrase in automaton.iter(value or "")}
                at += [row] * len(own)
                names += own
            columns = batch.take(pa.array(at, pa.int64())).columns
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string())], [*batch.schema.names, "phrase"])

    return run
