"""Composed jobs: per-report jobs, the full refresh, and incremental upkeep of the fact."""
