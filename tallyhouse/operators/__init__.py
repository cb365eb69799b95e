"""DataFrame transformations for each step of the billing pipeline."""
