"""DataFrame-in, DataFrame-out operators: cleaning, reports, quality, analytics, shaping, requests."""
