"""Scheduled batch jobs. Each is idempotent and safe to rerun after an interruption."""
