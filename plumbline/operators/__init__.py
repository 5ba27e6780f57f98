"""DataFrame transformations that take column names as arguments and work with any flat schema."""
