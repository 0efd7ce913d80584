"""Stored tables as external Parquet with numbered versions.

Layout: ``<root>/<database>/<table>/v000001/``, ``v000002/`` ... A version is
committed once its ``_SUCCESS`` marker exists; the table is the highest
committed version. Because of that:

* an overwrite or a merge writes the *next* version and only then moves the
  catalog entry, so a failed write leaves the previous rows readable (Spark's
  own overwrite deletes the old files first, and overwriting a path that is
  being read destroys the input);
* a new session reopens a table from its folder, since the session catalog
  is not persistent;
* an append adds files to the current version through Spark's commit
  protocol, so a failed append adds nothing.

A table can also be stored in parts (:meth:`TableStore.overwrite_parts`). Then a
version holds only the parts that it changed, and the table is the latest
committed version of each part. A change commits as a whole and leaves the
files of all other parts as they are.

One writer per table is assumed. Old versions are kept until
:meth:`TableStore.drop_old_versions` is called; it only touches versions that
the same store wrote, so it can't delete another run's files.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("martlane.tables")

_VERSION = re.compile(r"^v(\d{6})$")
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"invalid database or table name {name!r}")
    return name


class TableStore:
    """Versioned external Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    # -- file system -------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def table_dir(self, db: str, name: str) -> str:
        return f"{self.root}/{_check_name(db)}/{_check_name(name)}"

    def _versions(self, db: str, name: str) -> list[tuple[int, bool]]:
        """(number, committed) for every version folder, ascending."""
        fs, p = self._fs(self.table_dir(db, name))
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            m = _VERSION.match(st.getPath().getName())
            if st.isDirectory() and m:
                done = fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
                out.append((int(m.group(1)), bool(done)))
        return sorted(out)

    def current_path(self, db: str, name: str) -> str | None:
        committed = [n for n, ok in self._versions(db, name) if ok]
        if not committed:
            return None
        return f"{self.table_dir(db, name)}/v{committed[-1]:06d}"

    def _next_path(self, db: str, name: str) -> str:
        existing = [n for n, _ in self._versions(db, name)]
        return f"{self.table_dir(db, name)}/v{(max(existing) if existing else 0) + 1:06d}"

    # -- catalog -----------------------------------------------------------
    def qualified(self, db: str, name: str) -> str:
        return f"`{_check_name(db)}`.`{_check_name(name)}`"

    def _register(self, db: str, name: str, path: str) -> None:
        """Point the catalog entry at ``path``.

        The entry is external, so dropping it never touches files; it is
        recreated when the location changes, which also picks up the
        schema of the version it now names.
        """
        spark = self.spark
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{_check_name(db)}` LOCATION '{self.root}/{db}'")
        q = self.qualified(db, name)
        if spark.catalog.tableExists(f"{db}.{name}"):
            loc = spark.sql(f"DESCRIBE TABLE EXTENDED {q}").filter("col_name = 'Location'").collect()
            if loc and loc[0]["data_type"].rstrip("/").endswith(path.split("://")[-1].rstrip("/")):
                spark.sql(f"REFRESH TABLE {q}")
                return
            spark.sql(f"DROP TABLE {q}")
        spark.sql(f"CREATE TABLE {q} USING parquet LOCATION '{path}'")

    def versions(self, db: str, name: str) -> list[int]:
        """Committed version numbers of a table, oldest first."""
        return [n for n, ok in self._versions(db, name) if ok]

    def read_version(self, db: str, name: str, version: int) -> DataFrame:
        """Scan one committed version of a table (older versions are kept)."""
        if version not in self.versions(db, name):
            raise FileNotFoundError(f"table {db}.{name} has no committed version {version}")
        return self.spark.read.parquet(f"{self.table_dir(db, name)}/v{version:06d}")

    def exists(self, db: str, name: str) -> bool:
        return self.current_path(db, name) is not None

    def open(self, db: str, name: str) -> DataFrame:
        """Scan the latest committed version; works from a new session."""
        path = self.current_path(db, name)
        if path is None:
            raise FileNotFoundError(f"table {db}.{name} does not exist under {self.root}")
        self._register(db, name, path)
        return self.spark.table(f"{db}.{name}")

    def ensure(self, db: str, name: str, schema: T.StructType) -> DataFrame:
        """Create an empty typed table if absent; an existing one is untouched."""
        if self.current_path(db, name) is None:
            empty = self.spark.createDataFrame([], schema)
            empty.write.mode("errorifexists").parquet(self._next_path(db, name))
        return self.open(db, name)

    def schema(self, db: str, name: str) -> T.StructType:
        return self.open(db, name).schema

    def _conform(self, df: DataFrame, schema: T.StructType) -> DataFrame:
        """Bind columns by name and cast to the table's types, in its order."""
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"rows lack table columns {missing}")
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def append(self, df: DataFrame, db: str, name: str) -> None:
        """Add rows without deduplication; the first append creates the table."""
        if self.current_path(db, name) is None:
            self.ensure(db, name, df.schema)
        target = self.open(db, name)
        rows = self._conform(df, target.schema)
        rows.write.mode("append").parquet(self.current_path(db, name))
        self._register(db, name, self.current_path(db, name))

    def overwrite(self, df: DataFrame, db: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Replace the contents with ``df`` as a new version.

        ``df`` may read the current version: the new rows go to a new
        folder, and the catalog moves only after the write has committed.
        """
        if schema is None and self.current_path(db, name) is not None:
            schema = self.open(db, name).schema
        rows = self._conform(df, schema) if schema is not None else df
        path = self._next_path(db, name)
        rows.write.mode("errorifexists").parquet(path)
        self._written.add(path)
        self._register(db, name, path)
        return self.spark.table(f"{db}.{name}")

    def replace_rows(self, changed: DataFrame, db: str, name: str, schema: T.StructType, keys: list[str]) -> DataFrame:
        """Put ``changed`` in the place of the stored rows with the same ``keys``.

        A missing key equals a missing key, and rows of all other keys stay. The
        table is created if absent. ``changed`` is read once, and old and new
        rows meet in one shuffle, so no side is sent whole to every task.
        """
        stored = self.ensure(db, name, schema).withColumn("_new", F.lit(False))
        rows = stored.unionByName(changed.withColumn("_new", F.lit(True)))
        replaced = F.max("_new").over(Window.partitionBy(*keys))
        kept = rows.withColumn("_replaced", replaced).filter(F.col("_new") | ~F.col("_replaced"))
        return self.overwrite(kept, db, name, schema)

    # -- tables stored in parts ---------------------------------------------
    def overwrite_parts(self, df: DataFrame, db: str, name: str, part: Column, gather: bool = True) -> int:
        """Replace each part that ``df`` has rows of, and return the new version.

        ``part`` gives a row's part, an integer. Parts without rows in ``df``
        stay as they are. A part with many rows is written by several tasks.
        Rows are first gathered by part, for few files. Without ``gather`` each
        task writes the rows it has, one file for each part: for tables that
        are too large to be shuffled for that.
        """
        path = self._next_path(db, name)
        rows = df.withColumn("part", part)
        if gather:
            rows.hint("rebalance", "part").write.partitionBy("part").mode("errorifexists").parquet(path)
            return int(path[-6:])
        # With a file open for each part, tasks need not sort their rows either.
        conf, before = self.spark.conf, self.spark.conf.get(_OPEN_FILES)
        conf.set(_OPEN_FILES, "128")
        try:
            rows.write.partitionBy("part").mode("errorifexists").parquet(path)
        finally:
            conf.set(_OPEN_FILES, before)
        return int(path[-6:])

    def open_parts(
        self, db: str, name: str, schema: T.StructType, parts: Iterable[int] | None = None, until: int | None = None
    ) -> DataFrame:
        """Scan a table stored in parts, or only some ``parts``, as of version ``until``."""
        wanted = None if parts is None else {f"part={p}" for p in parts}
        latest: dict[str, str] = {}
        for version in self.versions(db, name):
            if until is None or version <= until:
                fs, p = self._fs(f"{self.table_dir(db, name)}/v{version:06d}")
                for st in fs.listStatus(p):
                    folder = st.getPath().getName()
                    if folder.startswith("part=") and (wanted is None or folder in wanted):
                        latest[folder] = st.getPath().toString()
        if not latest:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*latest.values())

    def parts_of(self, db: str, name: str, version: int) -> list[int]:
        """The parts that one version of a table replaced."""
        fs, p = self._fs(f"{self.table_dir(db, name)}/v{version:06d}")
        names = [st.getPath().getName() for st in fs.listStatus(p)]
        return sorted(int(n.removeprefix("part=")) for n in names if n.startswith("part="))

    def drop_old_versions(self, db: str, name: str, keep: int = 2) -> list[int]:
        """Delete all but the latest ``keep`` versions and return those deleted.

        Only versions that this store wrote by :meth:`overwrite` go; the
        current one and any without a ``_SUCCESS`` marker, which may still be
        being written, always stay. A second call deletes nothing.
        """
        if keep < 1:
            raise ValueError("the current version can't be dropped")
        dropped = []
        for number in self.versions(db, name)[:-keep]:
            path = f"{self.table_dir(db, name)}/v{number:06d}"
            if path not in self._written:
                continue
            fs, p = self._fs(path)
            if not fs.delete(p, True):
                raise OSError(f"version {number} of {db}.{name} could not be deleted")
            self._written.discard(path)
            log.info("deleted version %d of %s.%s", number, db, name)
            dropped.append(number)
        return dropped

    def all_versions(self, db: str, name: str) -> DataFrame:
        """The rows of every version that can be read, with its number as ``version``."""
        rows = None
        for number in self.versions(db, name):
            part = self.read_version(db, name, number).select(F.lit(number).cast("bigint").alias("version"), "*")
            rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
        if rows is None:
            raise FileNotFoundError(f"table {db}.{name} does not exist under {self.root}")
        return rows
