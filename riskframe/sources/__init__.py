"""Readers and writers for CSV deliveries, stored tables, model bundles and run records."""
