"""DataFrame-to-DataFrame transformations. They do not read tables or write results."""
