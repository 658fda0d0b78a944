"""Relational steps of the reports: joins, aggregations, ordering."""
