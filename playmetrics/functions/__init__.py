"""Column expressions shared by the operators: timings, dimension normalisation and parsing helpers."""
