"""Batch jobs that write persisted tables. Each is safe to rerun after an interruption."""
