"""Job functions by name, for tests that compare jobs with their DuckDB statements."""

from tripflow.cli import JOBS

__all__ = ["JOBS"]
