"""Web server access log analyses. Each takes and returns DataFrames."""
