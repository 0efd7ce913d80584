"""Keyed merge of a source into a target: update on a match, insert the rest.

Semantics, as in SQL ``MERGE ... WHEN MATCHED THEN UPDATE WHEN NOT MATCHED
THEN INSERT``:

* keys match by equality, so a NULL key never matches anything;
* a target row matching exactly one source row takes that row's values for
  the update columns (a source NULL overwrites); other columns keep theirs;
* a target row matching two or more source rows is an error;
* unmatched target rows stay; unmatched source rows are inserted, repeated
  keys each; nothing is deleted.

Plan: rows with a NULL key never match, so they bypass the join. The source
is reduced to one row per key with its count, and the target left-joined to
it, which lets adaptive execution split a key held by very many target rows.
Source rows whose key the target lacks are added by an anti join. The
duplicate check is a ``raise_error`` inside a filter, so column pruning can
never remove it.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DUPLICATE_MATCH = "DUPLICATE_MERGE_MATCH"


class DuplicateMatchError(RuntimeError):
    """A target row matched two or more source rows; the target is unchanged."""

    def __init__(self, key: str, message: str | None = None):
        self.key = key
        super().__init__(message or f"merge failed: key {key} matches two or more source rows")


def as_duplicate_match(exc: BaseException) -> DuplicateMatchError | None:
    """The merge error carried by a Spark failure, if that is its cause."""
    text = str(exc)
    m = re.search(DUPLICATE_MATCH + r" key=\[(.*?)\]", text, re.S)
    if m is None:
        return None
    return DuplicateMatchError(m.group(1))


def _key_text(cols: list[Column]) -> Column:
    return F.concat_ws(", ", *[F.coalesce(c.cast("string"), F.lit("NULL")) for c in cols])


def upsert(target: DataFrame, source: DataFrame, keys: list[str], update: list[str] | None = None) -> DataFrame:
    """The target after merging ``source`` on ``keys`` (lazy; raises at write).

    ``update`` lists the columns replaced on a match; by default every
    non-key column. Source columns are bound by name and cast to the
    target's types; the output keeps the target's column order.
    """
    tcols = target.columns
    upd = [c for c in tcols if c not in keys] if update is None else list(update)
    missing = [c for c in tcols if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks target columns {missing}")
    types = {f.name: f.dataType for f in target.schema.fields}
    src = source.select(*[F.col(c).cast(types[c]).alias(c) for c in tcols])
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])

    # One row per source key; its values matter only where it is the only one.
    by_key = (
        src.filter(has_key)
        .groupBy(*[F.col(k).alias(f"s_{k}") for k in keys])
        .agg(F.count(F.lit(1)).alias("_s_n"), F.first(F.struct(*upd)).alias("_s"))
    )
    t = target.filter(has_key)
    same = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"s_{k}") for k in keys])
    message = F.concat(F.lit(f"{DUPLICATE_MATCH} key=["), _key_text([F.col(k) for k in keys]), F.lit("]"))
    joined = t.join(by_key, same, "left").filter(
        F.when(F.col("_s_n") > 1, F.raise_error(message)).otherwise(F.lit(True))
    )
    kept = joined.select(
        *[F.when(F.col("_s_n").isNotNull(), F.col(f"_s.{c}")).otherwise(F.col(c)).alias(c) if c in upd else c for c in tcols]
    )
    known = t.select(*[F.col(k).alias(f"t_{k}") for k in keys])
    absent = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"t_{k}") for k in keys])
    added = src.filter(has_key).join(known, absent, "left_anti")
    return kept.unionByName(added).unionByName(target.filter(~has_key)).unionByName(src.filter(~has_key))


def conflicting_keys(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Keys present in the target that occur in two or more source rows.

    Columns: the keys, target_rows, source_rows. NULL keys never match and
    are excluded. An empty result means a merge will not fail on duplicates.
    Both sides are reduced to one row per key before the join.
    """
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    s = source.filter(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("source_rows"))
    s = s.filter(F.col("source_rows") > 1)
    t = target.filter(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("target_rows"))
    return t.join(s, keys, "inner").select(*keys, "target_rows", "source_rows")
