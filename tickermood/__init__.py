"""tickermood: market and sentiment analytics as Spark DataFrame jobs.

The package turns saved exchange candle responses, market-mood index responses
and forum post dumps into typed, partitioned tables; tags, deduplicates and
scores the posts; computes the dashboard's indicators, correlations and range
means; and fits, backtests and tunes a trend-plus-seasonality forecast for
every series at once.

Layout:

* ``sources``   - readers of raw responses and stored tables, and table writers.
* ``functions`` - Column-level helpers (time, text and number rules).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - end-to-end jobs and the runnable queries over a raw folder.
* ``streaming`` - Structured Streaming versions of the ingestion jobs.
"""

__version__ = "0.1.0"
