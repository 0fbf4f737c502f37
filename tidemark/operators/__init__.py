"""Table operators: DataFrame-in, DataFrame-out building blocks."""
