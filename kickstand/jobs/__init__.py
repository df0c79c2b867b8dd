"""Idempotent job entry points that take sources and an output directory."""
