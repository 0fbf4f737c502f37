"""Data quality: the validator, generic checks, check suites and table profiles.

A check is a DataFrame of offending rows: empty means pass.  Nothing here
collects rows to the driver; reports are small DataFrames built from
aggregates.
"""
