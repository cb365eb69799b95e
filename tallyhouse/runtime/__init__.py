"""Spark session, file system and scratch storage utilities."""
