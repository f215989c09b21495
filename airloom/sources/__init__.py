"""Data sources and sinks: input tables, landed pages, warehouse tables and scratch storage."""
