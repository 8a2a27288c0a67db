"""Exactly-once sinks for writing micro-batches to tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ridetally.sources.releases import Draft, Release, Table, latest_release

# Compact a keyed table once it has this many folders, even if few changes are pending.
_MAX_FOLDERS = 64


def exactly_once(
    root: str, write_batch: Callable[[DataFrame, Draft], None]
) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` function that publishes `write_batch`'s output with the batch id.

    On restart, Spark replays the last batch unless its checkpoint marks it as committed. Batches
    that are already published are skipped, which makes the write idempotent.
    """

    def process_batch(df: DataFrame, batch_id: int) -> None:
        release = latest_release(df.sparkSession, root)
        stream_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if release.state.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"the tables in {root} were written under another checkpoint"
            )
        if batch_id <= release.state.get("batch_id", -1):
            # Spark commits a batch's state only if all its rows are consumed.
            df.write.format("noop").mode("append").save()
            return
        draft = release.draft()
        write_batch(df, draft)
        draft.publish(stream_id=stream_id, batch_id=batch_id)

    return process_batch


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, into which micro-batches are upserted.

    `merge` reduces all rows for a key to one. By default the table is rewritten on every batch
    (copy-on-write). For a large table that costs far more than the batch itself, since
    late-arriving rows touch every part of it. With `rewrite_at_share`, changes are appended as
    deltas (merge-on-read) and compacted once they reach that fraction of the table's rows.
    """

    table: Table
    merge: Callable[[DataFrame], DataFrame]
    rewrite_at_share: float = 0.0

    def read(self, release: Release) -> DataFrame:
        """Return the current row for each key, merging any pending changes."""
        df = release.read(self.table)
        _, pending_rows = self._sizes(release)
        return self.merge(df) if pending_rows else df

    def upsert(self, draft: Draft, changes: DataFrame) -> None:
        """Upsert `changes`, which must have one row per key."""
        base_rows, pending_rows = self._sizes(draft)
        num_dirs = len(draft.folders.get(self.table.name, []))
        if pending_rows < base_rows * self.rewrite_at_share and num_dirs < _MAX_FOLDERS:
            pending_rows += draft.append(self.table, changes)["row_count"]
        else:
            merged = (
                self.merge(draft.read(self.table).unionByName(changes))
                if num_dirs
                else changes
            )
            draft.clear(self.table)
            base_rows = draft.append(self.table, merged)["row_count"]
            pending_rows = 0
        draft.state[self.table.name] = (base_rows, pending_rows)

    def _sizes(self, release: Release) -> tuple[int, int]:
        """Return the row count at the last compaction and the number of rows appended since."""
        return release.state.get(self.table.name, (0, 0))
