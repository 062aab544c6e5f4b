"""Declared-schema readers and writers for the raw panel and the warehouse tables."""
