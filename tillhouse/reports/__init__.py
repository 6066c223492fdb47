"""Business reports on the Silver and Gold layers. Each takes DataFrames and returns a DataFrame."""
