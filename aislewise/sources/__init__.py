"""Data sources and sinks: warehouse tables, CSV files, report editions and stored tables."""
