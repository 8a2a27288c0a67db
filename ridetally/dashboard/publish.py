"""Build the dashboard panels for a filter selection and publish them as tables for a front end.

Panels are published atomically as one release, so readers never see a mix of two selections.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from ridetally.dashboard import charts
from ridetally.dashboard.kpis import headline, compute_kpis_per_selection
from ridetally.dashboard.selection import number_rows_newest_first, search, select
from ridetally.dashboard.tallies import aggregate_daily_totals
from ridetally.dashboard.variability import compute_box_stats, outliers
from ridetally.functions.dates import MONTH_LABELS, iso_date_label
from ridetally.functions.quantiles import QUARTILES
from ridetally.operators.columns import union_by_name
from ridetally.operators.joins import join_lookup
from ridetally.runtime import checkpoint, run_concurrently
from ridetally.schemas import FACT_COLUMNS
from ridetally.sources.releases import Draft, Release, Table, latest_release
from ridetally.warehouse.tables import FACTS, MODES, SUMMARY, Warehouse

log = logging.getLogger(__name__)

Panels = dict[str, DataFrame]


def build_chart_panels(
    facts: DataFrame,
    mode_dim: DataFrame,
    years: Sequence[int] | None = None,
    modes: Sequence[str] | None = None,
) -> Panels:
    """Build the KPI and chart panels, by default for all years and all modes in `mode_dim`.

    The facts are scanned twice: once for the box plot, and once for the daily aggregates that
    feed all other panels.
    """
    filtered = select(facts, years, modes)
    if modes is None:
        filtered = join_lookup(filtered, mode_dim, ["transport_type"], "left_semi")
    daily_totals, box_stats = run_concurrently(
        facts.sparkSession,
        lambda: checkpoint(aggregate_daily_totals(filtered)),
        lambda: compute_box_stats(filtered),
    )
    # A mode with only null ridership has no box plot statistics, but must still appear on the axis.
    distinct_modes = daily_totals.select("transport_type").distinct()
    return {
        "kpi": headline(daily_totals),
        "trend": charts.trend(daily_totals),
        "day_type": charts.average_by_day_type(daily_totals),
        "heatmap": charts.heatmap(daily_totals),
        "share": charts.share(daily_totals),
        "variability": distinct_modes.join(box_stats, "transport_type", "left"),
    }


def build_fact_panels(
    facts: DataFrame,
    years: Sequence[int] | None = None,
    modes: Sequence[str] | None = None,
    pattern: str = "",
) -> Panels:
    """Build the selection's `outliers` panel and a `table` of rows whose mode matches `pattern`."""
    filtered = select(facts, years, modes)
    columns = ["id", *FACT_COLUMNS]
    outlier_rows, matching_rows = run_concurrently(
        facts.sparkSession,
        lambda: number_rows_newest_first(
            outliers(filtered, columns), [*columns, "side"]
        ),
        lambda: number_rows_newest_first(search(filtered, pattern), columns),
    )
    return {"outliers": outlier_rows, "table": matching_rows}


def publish(panels: Panels, output_dir: str) -> Panels:
    """Publish `panels` as a new release replacing all earlier panels, and read them back."""
    spark = next(iter(panels.values())).sparkSession
    draft = Draft(spark, output_dir, latest_release(spark, output_dir).number + 1)
    writes = [
        partial(draft.append, Table(name, df.schema.toNullable().toDDL()), df)
        for name, df in panels.items()
    ]
    row_counts = {
        name: metrics["row_count"]
        for name, metrics in zip(panels, run_concurrently(spark, *writes))
    }
    release = draft.publish(rows_shown=row_counts)
    log.info("rows shown in %s: %s", output_dir, row_counts)
    return _read_stored_panels(release)


def publish_warehouse(
    warehouse: Warehouse,
    output_dir: str,
    years: Sequence[int] | None = None,
    modes: Sequence[str] | None = None,
    pattern: str | None = None,
) -> Panels:
    """Publish the chart panels and `yearly` totals for the latest warehouse load.

    If `pattern` is given, the row-level fact panels are published too.
    """
    snapshot = warehouse.existing()
    panels = build_chart_panels(
        snapshot.read(FACTS), snapshot.read(MODES), years, modes
    )
    panels["yearly"] = charts.totals_from_summary(
        select(snapshot.read(SUMMARY), years, modes)
    )
    if pattern is not None:
        panels |= build_fact_panels(snapshot.read(FACTS), years, modes, pattern)
    return publish(panels, output_dir)


def read_panels(spark: SparkSession, output_dir: str) -> Panels:
    """Read the panels of the latest release, keyed by name."""
    return _read_stored_panels(latest_release(spark, output_dir))


def publish_kpi_lookup(
    facts: DataFrame, output_dir: str, years: Sequence[int], modes: Sequence[str]
) -> DataFrame:
    """Replace the lookup table of KPIs for every filter combination, and return it."""
    lookup = compute_kpis_per_selection(facts, years, modes)
    return publish({"kpis": lookup.hint("rebalance")}, f"{output_dir}/kpi_lookup")[
        "kpis"
    ]


def extract_panel_points(panels: Panels) -> DataFrame:
    """Unpivot the chart panels into data points with `panel`, `series`, `label` and `value`."""

    def unpivot_panel(
        name: str, series: Column, *labeled_cols: tuple[Column | str, str]
    ) -> DataFrame:
        structs = [
            struct(lit(label).alias("label"), col(column).cast("double").alias("value"))
            for label, column in labeled_cols
        ]
        return panels[name].select(
            lit(name).alias("panel"), series.alias("series"), inline(array(*structs))
        )

    mode = col("transport_type")
    year = col("year").cast("string")
    kpi_cols = ["total_riders", "avg_daily_riders", "peak_riders"]
    point_dfs = [
        unpivot_panel("kpi", lit("all"), *[(name, name) for name in kpi_cols]),
        unpivot_panel(
            "heatmap", year, *[(month, month.lower()) for month in MONTH_LABELS]
        ).dropna(),
        unpivot_panel("trend", mode, (iso_date_label("date"), "ridership")),
        unpivot_panel("day_type", mode, (col("day_type"), "avg_ridership")),
        unpivot_panel("share", mode, ("percent", "share_pct")),
        unpivot_panel("variability", mode, *[(name, name) for name in QUARTILES]),
    ]
    if "yearly" in panels:
        point_dfs.append(unpivot_panel("yearly", mode, (year, "total_ridership")))
    return union_by_name(point_dfs)


def _read_stored_panels(release: Release) -> Panels:
    return {
        name: release.read(Table(name, schema))
        for name, schema in release.schemas.items()
    }
