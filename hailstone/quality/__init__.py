"""Data tests and model contracts: DataFrame checks, declarative rules, and their runners."""
