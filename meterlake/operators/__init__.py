"""DataFrame-to-DataFrame transformations: cleaning, checks, summaries and their building blocks."""
