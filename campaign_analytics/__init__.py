"""Feature preparation for retail sale campaigns on Spark.

The library turns raw campaign, listing, product-snapshot, survey, channel and
sales tables into cleaned, checked feature tables. Every operator is a function
from DataFrames to a DataFrame built from Spark's built-in expressions, so the
whole pipeline stays one Catalyst plan that the cluster distributes.
"""

__all__ = []
