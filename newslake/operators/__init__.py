"""Table operators: DataFrame -> DataFrame transformations."""
