"""Reports and jobs built from the operators.

Each report is a function of DataFrames; its ``run_*`` twin takes a session and the
folder holding the Parquet tables, reads what it needs and returns the report.
"""
