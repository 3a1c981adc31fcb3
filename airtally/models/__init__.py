"""Transformations from raw feeds to warehouse tables: staging, metrics and per-customer analytics."""
