"""Rating analyses that do not require a fitted model. Each takes and returns DataFrames."""
