"""Skew-tolerant distributed algorithms that are independent of the billing domain."""
