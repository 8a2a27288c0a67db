"""Transactional load steps. Changes are not visible in the warehouse until `commit`."""

import logging
from collections.abc import Collection
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    equal_null,
    lit,
    monotonically_increasing_id,
    nvl2,
    struct,
    when,
    zeroifnull,
)

from ridetally.operators.columns import union_by_name
from ridetally.operators.joins import Lookup
from ridetally.schemas import FACT_KEY, RIDERSHIP_TYPE, SUMMARY_KEY
from ridetally.sources.releases import Table
from ridetally.warehouse.lines import (
    Batch,
    invalid_lines,
    mode_too_long,
    with_consecutive_ids,
)
from ridetally.warehouse.summary import compute_deltas, merge_totals, compute_totals
from ridetally.warehouse.tables import (
    FACTS,
    ID_COLUMNS,
    MODES,
    QUARANTINE,
    SUMMARY,
    Warehouse,
    last_id,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The outcome and metrics of a load."""

    load_no: int
    decision: str
    finished_at: str
    inserted: int
    # Fact count and total ridership after the load; None while the summary is stale.
    stored_rows: int | None
    stored_total: Decimal | None
    source: str | None = None
    fingerprint: str | None = None
    row_count: int = 0
    offered: int = 0
    invalid_rows: int = 0


class Transaction:
    """An atomic change to a warehouse. Steps that write different tables may run concurrently."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.before = warehouse.snapshot()
        self.draft = self.before.draft()
        if self.draft.schemas.pop(SUMMARY.name, SUMMARY.schema) != SUMMARY.schema:
            # A summary with an older schema is missing columns, so it must be recomputed.
            self.draft.state["summary_is_stale"] = True
        for table in ID_COLUMNS:
            self.draft.create(table)
        self._last_ids = {
            table.name: last_id(self.before, table) for table in ID_COLUMNS
        }
        self.draft.state.setdefault("size", {"rows": 0, "total": 0})
        self._inserted = 0
        # The facts inserted or updated so far, and the distinct values of their `year` column.
        self._changed_facts: list[DataFrame] = []
        self._changed_years: set[int] = set()

    def quarantine(self, lines: DataFrame) -> None:
        """Quarantine invalid lines with a reason, skipping any quarantined by an earlier load."""
        rejected = invalid_lines(lines)
        if self.before.folders.get(QUARANTINE.name):
            rejected = rejected.subtract(
                self.before.read(QUARANTINE).select(*rejected.columns)
            )
        self.draft.append(QUARANTINE, rejected.hint("rebalance"))

    def add_modes(self, lines: DataFrame) -> None:
        """Append any new modes in `lines` to the mode table. Modes are never deleted."""
        incoming_modes = (
            lines.filter(~mode_too_long()).select("transport_type").distinct()
        )
        new_modes = incoming_modes.join(
            self.before.read(MODES), "transport_type", "left_anti"
        )
        self._write(
            MODES, new_modes.withColumn("transport_type_id", self._new_id(MODES))
        )

    def clear_facts(self, years: Collection[int] | None = None) -> None:
        """Delete all facts, or only those dated in `years`."""
        self.draft.clear(FACTS, years)

    def remove_sites(self, sites: Lookup) -> None:
        """Delete all facts for the given sites, rewriting only the affected year partitions."""
        site_facts = sites.join_to(self.before.read(FACTS), "left_semi", hot_keys=False)
        if years := site_facts.agg(collect_set(F.year("date"))).first()[0]:
            self.clear_facts(years)
            existing = self.before.read(FACTS, years)
            self._write(FACTS, sites.join_to(existing, "left_anti", hot_keys=False))

    def insert_facts(self, facts: DataFrame) -> None:
        """Append facts whose keys are unique and not already in the table.

        Rows are range-partitioned by date so that later loads and queries can skip files.
        """
        if self.warehouse.consecutive_ids:
            facts = with_consecutive_ids(facts, last_id(self.before, FACTS))
        facts = facts.repartitionByRange("date", "site_id")
        if not self.warehouse.consecutive_ids:
            facts = facts.withColumn("id", self._new_id(FACTS))
        facts = facts.withColumn("load_no", lit(self.draft.number))
        result = self._write(FACTS, facts, stored_years=collect_set("year"))
        self._inserted += result["row_count"]
        old_values = {
            "was_stored": lit(False),
            "old_ridership": lit(None).cast(RIDERSHIP_TYPE),
        }
        inserted = self.draft.appended(FACTS, result["folders"]).withColumns(old_values)
        self._note_changes(inserted, result["stored_years"])

    def correct_facts(self, corrections: DataFrame, existing: DataFrame) -> None:
        """Upsert corrections with unique keys. `existing` must include all facts with those keys.

        A matched fact gets the new ridership, even if null, and keeps its id and year. Only year
        partitions with a changed value are rewritten, without a shuffle if there are few changes.
        """
        old = existing.select(
            *FACT_KEY, "year", col("ridership").alias("old_ridership")
        )
        is_changed = ~equal_null("ridership", "old_ridership")
        matched = Lookup(
            old.join(corrections.select(*FACT_KEY, "ridership"), FACT_KEY),
            FACT_KEY,
            years=collect_set(when(is_changed, F.year("date"))),
            stored_years=collect_set(when(is_changed, col("year"))),
        )
        if years := matched.metrics["years"]:
            changed = matched.table.filter(is_changed).withColumn(
                "was_stored", lit(True)
            )
            lookup = Lookup(
                changed.select(*FACT_KEY, struct("ridership").alias("new")), FACT_KEY
            )
            facts = lookup.join_to(
                self.before.read(FACTS, years), "left", hot_keys=False
            )
            updated_cols = {
                "ridership": nvl2("new", "new.ridership", "ridership"),
                "load_no": nvl2("new", lit(self.draft.number), "load_no"),
            }
            self.clear_facts(years)
            self._write(FACTS, facts.withColumns(updated_cols))
            self._note_changes(changed, matched.metrics["stored_years"])
        self.insert_facts(matched.join_to(corrections, "left_anti", hot_keys=False))

    def upsert_summary(self) -> None:
        """Merge the totals of all facts into the summary. Rows without facts keep their total."""
        totals = compute_totals(self.draft.read(FACTS))
        self.draft.state["summary_is_stale"] = False
        self._write_summary(merge_totals(self.draft.read(SUMMARY), totals))

    def add_changes_to_summary(self) -> None:
        """Update the summary incrementally after inserts and corrections.

        Only the changed facts are aggregated, and only their years are rewritten. Falls back to
        `upsert_summary` if the summary is stale.
        """
        if self.draft.state.get("summary_is_stale"):
            self.upsert_summary()
        elif years := self._changed_years:
            deltas = compute_deltas(union_by_name(self._changed_facts))
            merged = merge_totals(self.draft.read(SUMMARY, years), deltas, add=True)
            self._write_summary(merged, years)

    def rebuild_summary_of_sites(self, sites: Lookup) -> None:
        """Replace the given sites' summary rows with the totals of the newly inserted facts."""
        others = sites.join_to(self.before.read(SUMMARY), "left_anti", hot_keys=False)
        self._write_summary(
            union_by_name([others, compute_totals(union_by_name(self._changed_facts))])
        )

    def rebuild_summary(self) -> None:
        """Recompute the summary from scratch, dropping rows that have no facts."""
        self.draft.clear(SUMMARY)
        self.upsert_summary()

    def rebuild_summary_year(self, year: int) -> None:
        """Rebuild the summary rows affected by replacing the facts dated in `year`.

        Facts are aggregated by their `year` column, which may not match their date. The affected
        rows are those for `year`, plus those for any old or new fact dated in that year.
        """
        summary = self.before.read(SUMMARY)
        year_facts = self.before.read(FACTS, [year]).unionByName(
            self.draft.read(FACTS, [year])
        )
        mismatched_keys = (
            year_facts.filter(col("year") != year).select(*SUMMARY_KEY).distinct()
        )
        min_year, max_year = mismatched_keys.agg(F.min("year"), F.max("year")).first()
        facts = self.draft.read(FACTS)
        totals = compute_totals(facts.filter(col("year") == year))
        unaffected = summary.filter(col("year") != year)
        if min_year is not None:
            candidates = facts.filter(
                col("year").between(min_year, max_year) & (col("year") != year)
            )
            totals = totals.unionByName(
                compute_totals(candidates).join(
                    mismatched_keys, SUMMARY_KEY, "left_semi"
                )
            )
            unaffected = unaffected.join(mismatched_keys, SUMMARY_KEY, "left_anti")
        rebuilt = totals.join(summary.select("id", *SUMMARY_KEY), SUMMARY_KEY, "left")
        self._write_summary(unaffected.unionByName(rebuilt))

    def commit(
        self, decision: str, batch: Batch | None = None, whole_file: bool = False
    ) -> LoadReport:
        """Save the load state, atomically publishing all tables written so far.

        With `whole_file`, the batch becomes the baseline for detecting changes in the file's
        next version.
        """
        if whole_file:
            self.draft.state["file"] = {
                "fingerprint": batch.fingerprint,
                "rows": batch.row_count,
            }
        is_current = not self.draft.state.get("summary_is_stale")
        size = self.draft.state["size"]
        batch_fields = ("source", "fingerprint", "row_count", "offered", "invalid_rows")
        report = LoadReport(
            load_no=self.draft.number,
            decision=decision,
            finished_at=datetime.now(UTC).isoformat(timespec="milliseconds"),
            inserted=self._inserted,
            stored_rows=size["rows"] if is_current else None,
            stored_total=Decimal(size["total"]) if is_current else None,
            **({name: getattr(batch, name) for name in batch_fields} if batch else {}),
        )
        self.draft.publish(last_ids=self._last_ids, load=asdict(report))
        log.info("%s: %s", self.warehouse.root, report)
        return report

    def _new_id(self, table: Table) -> Column:
        """Generate surrogate keys above the table's highest id so far, without a shuffle."""
        return monotonically_increasing_id() + (self._last_ids[table.name] + 1)

    def _note_changes(self, facts: DataFrame, stored_years: Collection[int]) -> None:
        self._changed_facts.append(facts)
        self._changed_years.update(stored_years)

    def _write_summary(
        self, df: DataFrame, years: Collection[int] | None = None
    ) -> None:
        """Overwrite the summary, or only `years`, and update the tracked fact count and total."""
        fact_count = zeroifnull(F.sum("days"))
        total = zeroifnull(F.sum(when(col("days") > 0, col("total_ridership"))))
        other_count, other_total = 0, Decimal(0)
        if years is not None:
            size = self.draft.state["size"]
            old_summary = self.draft.read(SUMMARY, years)
            old_count, old_total = old_summary.agg(fact_count, total).first()
            other_count = size["rows"] - old_count
            other_total = Decimal(size["total"]) - old_total
        self.draft.clear(SUMMARY, years)
        with_ids = df.withColumn("id", coalesce("id", self._new_id(SUMMARY)))
        result = self._write(
            SUMMARY, with_ids, facts=fact_count, total=total.cast("string")
        )
        self.draft.state["size"] = {
            "rows": other_count + result["facts"],
            "total": str(other_total + Decimal(result["total"])),
        }

    def _write(self, table: Table, df: DataFrame, **metrics: Column) -> dict[str, Any]:
        result = self.draft.append(
            table, df, last_id=F.max(ID_COLUMNS[table]), **metrics
        )
        self._last_ids[table.name] = max(
            self._last_ids[table.name], result["last_id"] or 0
        )
        if self.warehouse.on_write:
            self.warehouse.on_write(table)
        return result
