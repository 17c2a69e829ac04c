"""DataFrame -> DataFrame operators.  Time-series operators take the series key
columns (``keys``) and order each series by its time column."""
