"""Domain operators: DataFrame -> DataFrame functions over the canonical tables."""
