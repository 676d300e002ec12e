"""Data-quality checks: declarative specs, executors, the default suite and history."""
