"""DataFrame-to-DataFrame operators: cleaning, keys, dimensions, fact, analytics, reports."""
