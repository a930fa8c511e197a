"""Row-level and table-level operators: each takes DataFrames and returns a DataFrame."""
