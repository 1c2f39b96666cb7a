"""Ingestion jobs: load files and deliveries, validate them, and merge them into tables."""
