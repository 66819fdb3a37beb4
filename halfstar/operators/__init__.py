"""DataFrame transformations: joins, rankings, samples, summaries and chart data."""
