"""Readers and parsers that turn files and raw lines into typed rows."""
