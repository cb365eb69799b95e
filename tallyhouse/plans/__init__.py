"""End-to-end jobs. Each job is idempotent and commits its output atomically."""
