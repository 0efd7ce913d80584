"""Row-shape operators: flatten nested records, select by name, filter, stack.

All of these are single ``select``/``filter``/``union`` steps, so they fuse
into the surrounding stage and keep Parquet pruning and pushdown intact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlane.functions.text import contains_phrase


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Turn nested struct fields into top-level columns named ``a.b.c``.

    Arrays (and maps) are left as they are, elements included, as a JSON
    normaliser does. The result is one ``select`` built by walking the
    schema, so no data moves.
    """
    cols: list[Column] = []

    def walk(dtype: T.DataType, expr: Column, path: list[str]) -> None:
        if isinstance(dtype, T.StructType) and path:
            for f in dtype.fields:
                walk(f.dataType, expr.getField(f.name), [*path, f.name])
        else:
            cols.append(expr.alias(sep.join(path)))

    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            walk(f.dataType, F.col(_quote(f.name)), [f.name])
        else:
            cols.append(F.col(_quote(f.name)))
    return df.select(*cols)


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep the named columns in the given order; an unknown name is an error.

    Names are taken literally, so a flattened ``a.b`` column is selected as
    one column rather than as field ``b`` of ``a``.
    """
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; available: {df.columns}")
    return df.select(*[F.col(_quote(n)) for n in names])


def filter_like(df: DataFrame, column: str, phrase: str) -> DataFrame:
    """Whole rows whose ``column`` contains ``phrase`` exactly (NULL never matches).

    Wildcards in the phrase are literal; the predicate reaches Parquet scans
    as a pushed ``StringContains`` filter.
    """
    return df.filter(contains_phrase(column, phrase))


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates; absent columns are NULL."""
    if not frames:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
