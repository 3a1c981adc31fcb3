"""Data quality checks, quality gates, quarantine, profiling and load completeness audits."""
