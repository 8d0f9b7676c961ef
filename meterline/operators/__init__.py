"""Reusable relational pieces: location joins, ranking with ties, exact quantiles, graph rounds."""
