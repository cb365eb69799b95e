"""Consistency checks across exports, the ledger, contacts and issued invoices."""
