"""Distributed operators that Spark lacks. They work on DataFrames and do not depend on specific tables or paths."""
