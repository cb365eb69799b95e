"""Debt, sales and usage reports for the treasurer."""
