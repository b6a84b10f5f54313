"""ledgerline: retail-bank analytics on Spark.

Ingests raw bank tables, checks their keys, decodes legacy dates and codes,
builds a star schema, reports on the loan portfolio and customer behaviour,
and trains and evaluates a loan-risk model.  Every job is a DataFrame or
MLlib plan; nothing is gathered on the Spark driver except fitted model
parameters, metrics and small per-table summaries.
"""

__version__ = "0.1.0"
