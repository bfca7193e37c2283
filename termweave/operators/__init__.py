"""DataFrame transformations that the jobs in :mod:`termweave.plans` compose into pipelines."""
