"""clickforge: feature engineering, feature-subset search and model stacking
for rare-outcome prediction over large click logs, written for Spark.

The package is organised by layer:

- ``sources``   typed readers and writers for click logs, CSV and zip archives
- ``functions`` column expressions (time, keys, naming) shared by operators
- ``operators`` DataFrame -> DataFrame building blocks (group and trailing
                aggregates, neighbour deltas, spectral score, ranks, metrics)
- ``plans``     multi-step jobs: timeline, feature store, sampling, models,
                subset search, stacking and submissions
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
