"""Storage layer for job output."""
