"""Warehouse tables (modes, daily facts and yearly summary) and the loads that update them."""
