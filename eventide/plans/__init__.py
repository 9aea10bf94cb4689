"""The analyses: each a ``DataFrame -> DataFrame`` function with the job's defaults as
parameters, and a ``run_*`` function that reads a folder of tables and returns the result."""
