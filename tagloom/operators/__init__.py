"""DataFrame-to-DataFrame transformations. They do not read from or write to the caller's paths."""
