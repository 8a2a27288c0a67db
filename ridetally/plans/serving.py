"""A single job that loads the warehouse and publishes the updated dashboard."""

from ridetally.dashboard.publish import Panels, publish_warehouse
from ridetally.plans.etl import refresh, run_etl
from ridetally.warehouse.tables import Warehouse


def load_and_publish(
    input_dir: str,
    output_dir: str,
    warehouse: Warehouse,
    dashboard_dir: str,
    on_demand: bool = False,
    allow_feed_down: bool = False,
) -> Panels:
    """Run the batch job on fetched pages, or the refresh if `on_demand`, and publish the panels.

    A failed load raises and leaves the published panels unchanged. With `allow_feed_down`, a
    refresh may also empty the warehouse. The raw feeds and quarantine are written to `output_dir`.
    """
    if on_demand:
        refresh_options = {
            "allow_empty": allow_feed_down,
            "allow_feed_down": allow_feed_down,
        }
        refresh(warehouse, input_dir, output_dir, **refresh_options).require_success()
    else:
        etl_options = {"allow_feed_down": allow_feed_down, "warehouse": warehouse}
        run_etl(warehouse.spark, input_dir, output_dir, **etl_options)
    return publish_warehouse(warehouse, dashboard_dir)
