"""Data quality: declarative checks, quality gates, quarantine, profiling and reconciliation."""
