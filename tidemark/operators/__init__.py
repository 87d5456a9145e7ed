"""DataFrame transforms: each takes DataFrames and returns a DataFrame, lazily."""
