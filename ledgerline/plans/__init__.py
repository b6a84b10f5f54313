"""Query plans: each module builds DataFrames for one stage of the bank's work.

Every ``run_*`` function takes a SparkSession and the folder of raw tables and
returns a DataFrame; the pure transforms beside them take DataFrames.
"""
