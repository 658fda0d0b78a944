"""Pipelines built from the operators: reports, uploads, landing loads and snapshots."""
