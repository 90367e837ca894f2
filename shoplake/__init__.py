"""shoplake: retail sales analytics for a small shop's tables, written as Spark jobs.

The package is a set of plain functions from DataFrames to DataFrames:

- ``shoplake.sources``   read and write the shop tables under their declared schemas
- ``shoplake.functions`` column expressions shared by every job (money, text folding, parsing)
- ``shoplake.operators`` the operators: reports, data-quality checks, mutations, rewards,
                         sketches, basket mining and the small models
- ``shoplake.plans``     jobs that read a folder of tables, run operators and write results
- ``shoplake.streaming`` Structured Streaming forms of the line intake and reward rules
"""

__version__ = "0.1.0"
