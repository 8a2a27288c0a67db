"""Compaction and orphan detection for warehouse and streaming tables after many small appends."""

from collections import Counter
from collections.abc import Iterator

from ridetally.sources.releases import Release, Table
from ridetally.sources.small_files import SmallFiles


def compact(release: Release, max_folders: int = 1) -> Release:
    """Compact each table or year partition with more than `max_folders` folders. Rows are unchanged.

    The new files are evenly sized. Year partitions are sorted by date, so that date filters can
    skip most files.
    """
    draft = release.draft()
    for name, folders in release.folders.items():
        folder_counts = Counter(folder.year for folder in folders)
        if fragmented_years := [
            year for year, count in folder_counts.items() if count > max_folders
        ]:
            table = Table(
                name, release.schemas[name], by_year=None not in folder_counts
            )
            df = release.read(table, fragmented_years)
            draft.clear(table, fragmented_years)
            sort_by_date = table.by_year and "date" in df.columns
            draft.append(
                table, df.orderBy("date") if sort_by_date else df.hint("rebalance")
            )
    return release if draft.folders == release.folders else draft.publish()


def find_orphaned_folders(release: Release) -> list[str]:
    """List unreferenced folders left by overwrites and failed runs. The library does not delete them.

    They are safe to remove once no job is writing and no reader is using an older release.
    """
    referenced_paths = {
        folder.path for folders in release.folders.values() for folder in folders
    }
    referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}

    def iter_orphans(parent: str) -> Iterator[str]:
        for name in SmallFiles(release.spark, f"{release.root}/{parent}").names():
            if (path := f"{parent}/{name}") in referenced_parents:
                yield from iter_orphans(path)
            elif path not in referenced_paths and not name.startswith("_"):
                yield f"{release.root}/{path}"

    return [folder for table in release.schemas for folder in iter_orphans(table)]
