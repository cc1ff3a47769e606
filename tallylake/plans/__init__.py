"""Batch jobs for the Bronze, Silver and Gold layers, incremental updates and the daily pipeline."""
