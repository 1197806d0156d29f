"""Table-level operators: DataFrame in, DataFrame out, never collecting table data."""
