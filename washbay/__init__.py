"""washbay: profiling and cleaning of large tables with Spark DataFrames.

Subpackages: ``functions`` (column expressions), ``operators`` (profiles, imputation,
scaling, dates, text, recommendations, de-duplication, validation, sketches, upserts),
``sources`` (CSV files and catalogue deliveries), ``plans`` (declarative cleaning plans),
``streaming`` (running profiles and cleaning of streams) and ``jobs`` (ready-made jobs).
"""

__version__ = "0.1.0"
