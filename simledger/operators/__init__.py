"""Business logic, implemented as transformations of conformed DataFrames."""
