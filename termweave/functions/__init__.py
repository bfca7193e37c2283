"""Row-level column expressions. None requires a shuffle, and all support streaming DataFrames."""
