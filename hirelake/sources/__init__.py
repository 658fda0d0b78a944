"""Reads and writes: the table catalog, landing and upload records, Avro."""
