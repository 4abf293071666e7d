"""DataFrame transformations. All are lazy, except for a few that materialize an intermediate result for reuse."""
