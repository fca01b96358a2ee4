"""Data sources and sinks: feed definitions, extracts, CSV files and scratch storage."""
