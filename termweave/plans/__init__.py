"""End-to-end pipelines that take DataFrames or paths, chain operators, and write or return a result."""
