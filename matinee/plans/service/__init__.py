"""Batch processing of service requests."""
