"""Refreshing stored sales marts from the fact table.

A refresh recomputes every rollup from the whole fact table and merges it
into its mart (``qty`` replaced on an id match, other rows inserted). The
four rollups share one scan: the fact rows are reduced once to totals by
brand, line, labels and month, and each mart re-aggregates those totals.
Each mart is written as a new table version, so a mart whose merge fails
keeps its previous contents while the others are refreshed.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from martlane import schemas
from martlane.operators.rollups import MART_NAMES, base_totals, rollup, stack_marts
from martlane.operators.upsert import DuplicateMatchError, as_duplicate_match, upsert
from martlane.sources.tables import TableStore

log = logging.getLogger("martlane.marts")

MART_TABLES = {
    "by_month": ("sales_by_month", schemas.SALES_BY_MONTH),
    "by_line_brand": ("sales_by_line_brand", schemas.SALES_BY_LINE_BRAND),
    "by_brand_month": ("sales_by_brand_month", schemas.SALES_BY_BRAND_MONTH),
    "by_line_month": ("sales_by_line_month", schemas.SALES_BY_LINE_MONTH),
}


@dataclass
class MergeReport:
    """Outcome of merging into stored tables: which failed and on what key."""

    failed: dict[str, str] = field(default_factory=dict)
    merged: list[str] = field(default_factory=list)


def merge_into_table(
    store: TableStore,
    db: str,
    table: str,
    schema,
    source: DataFrame,
    keys: list[str],
    update: list[str] | None = None,
) -> str | None:
    """Merge ``source`` into a stored table; return the conflicting key on failure.

    The table is created empty if absent. The merged rows are written as a
    new version; on a duplicate match the write fails and the table keeps
    its previous version.
    """
    target = store.ensure(db, table, schema)
    merged = upsert(target, source, keys, update)
    try:
        store.overwrite(merged, db, table, schema)
    except Exception as exc:  # the failure surfaces from the Spark job
        dup = as_duplicate_match(exc)
        if dup is None:
            raise
        log.warning("merge into %s.%s failed: key %s matches two or more source rows", db, table, dup.key)
        return dup.key
    return None


def refresh_marts(store: TableStore, db: str, facts: DataFrame, strict: bool = False) -> MergeReport:
    """Recompute the four rollups from ``facts`` and merge each into its mart."""
    base = base_totals(facts).persist()
    report = MergeReport()

    def merge(mart: str) -> tuple[str, str | None]:
        table, schema = MART_TABLES[mart]
        return mart, merge_into_table(store, db, table, schema, rollup(base, mart), ["id"], ["qty"])

    try:
        base.count()
        # The four merges are independent jobs over one small persisted
        # base; submitting them together lets the scheduler run them at once.
        with ThreadPoolExecutor(max_workers=len(MART_NAMES)) as pool:
            for mart, key in pool.map(merge, MART_NAMES):
                if key is None:
                    report.merged.append(mart)
                else:
                    report.failed[mart] = key
    finally:
        base.unpersist()
    if strict and report.failed:
        mart, key = next(iter(report.failed.items()))
        raise DuplicateMatchError(key, f"merge into mart {mart} failed on key {key}")
    return report


def read_marts(store: TableStore, db: str) -> DataFrame:
    """The four stored marts stacked, with a ``mart`` column."""
    return stack_marts({m: store.open(db, MART_TABLES[m][0]) for m in MART_NAMES})


def run_sales(
    store: TableStore,
    listing: DataFrame,
    manifest: DataFrame,
    raw_db: str = "processing",
    mart_db: str = "refined",
    table: str = "sales",
    load_mode: str = "append",
) -> tuple[DataFrame, MergeReport]:
    """The sales job: gate on the manifest, load workbooks, refresh the marts.

    The gate raises :class:`~martlane.sources.landing.MissingInputsError`
    before any write when an expected file is absent. ``load_mode`` is
    'append' (a re-run adds the rows again, doubling totals) or 'overwrite'
    (the fact table is replaced by this load, so re-runs are repeatable).
    """
    from martlane.plans.landing import load_workbooks
    from martlane.sources import landing, xlsx

    if load_mode == "append":
        load_workbooks(store, raw_db, table, listing, manifest)
    elif load_mode == "overwrite":
        landing.require_inputs(manifest, listing)
        store.overwrite(xlsx.bind_sales(xlsx.sheet_rows(landing.workbooks(listing))), raw_db, table, schemas.SALES)
    else:
        raise ValueError(f"load_mode must be 'append' or 'overwrite', not {load_mode!r}")
    report = refresh_marts(store, mart_db, store.open(raw_db, table))
    return read_marts(store, mart_db), report
