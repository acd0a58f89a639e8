"""DataFrame-to-DataFrame transformations that process all locations at once without writing to tables."""
