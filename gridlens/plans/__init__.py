"""Composite jobs: raw inputs to clean tables, enriched table and reports."""
