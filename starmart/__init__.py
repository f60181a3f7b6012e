"""starmart: a Spark-native sales warehouse.

Loads raw CRM and ERP extracts of a retailer, cleans them through bronze, silver and gold layers,
models a sales star schema and serves profiling, KPIs, rankings, trends, segmentation, customer and
product reports, dashboard datasets and data-quality checks. Every job is a DataFrame plan built
from Spark built-in expressions, so Catalyst and Tungsten plan it the same way on one machine or
on a cluster.
"""

__version__ = "0.1.0"
