"""Generic DataFrame operators: profiling, rates, tests, encoders, splits.  Column names are arguments."""
