"""DataFrame operators: `DataFrame -> DataFrame` steps composed into the jobs."""
