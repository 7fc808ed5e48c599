"""Readers and writers for input tables and sequencing file formats."""
