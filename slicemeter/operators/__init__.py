"""DataFrame transformations from raw messages to aggregated windows."""
