"""Schemas, readers and writers for the data store, feeds, CSV exchange files, databases and scratch storage."""
