"""Reading and writing: input tables, text and CSV files, and atomically updated outputs."""
