"""DataFrame transformations and their lightweight fitted state."""
