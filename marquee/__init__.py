"""marquee: bulk catalog, preference and recommendation analytics on Spark.

Every operator takes DataFrames and returns a DataFrame, and answers for all
users, movies, sessions or requests at once.  Jobs in :mod:`marquee.plans.jobs`
read a folder of Parquet tables and run one operator or a chain of them.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
