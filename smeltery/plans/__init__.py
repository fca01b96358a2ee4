"""DataFrame transformations that define each layer."""
