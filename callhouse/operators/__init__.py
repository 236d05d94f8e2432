"""DataFrame transformations for the warehouse layers, and their shared utilities."""
