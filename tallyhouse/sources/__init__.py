"""Readers and writers for the booking system's exports and the accounting snapshots."""
