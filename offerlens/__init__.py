"""offerlens: promotion attribution, campaign economics and customer segmentation on Spark.

The library turns an offer catalog, member profiles and an app event log into
offer instances (which sends were seen and redeemed before they expired),
per-customer features, campaign reports and explainable customer segments.
Every operator takes and returns Spark DataFrames; models are fitted with
distributed aggregates and only their parameters reach the driver.
"""

__version__ = "0.1.0"
