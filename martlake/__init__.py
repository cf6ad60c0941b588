"""martlake: retail analytics on Spark.

Loads marketplace exports (customers, sellers, products, orders with their lines,
payments and reviews) into a star schema, checks data quality, reports on customers,
products and sales over time, scores and segments customers, and fits churn,
lifetime-value and basket models. Every job is a DataFrame plan that Spark
partitions and optimises; nothing passes whole through the driver.
"""

__version__ = "0.1.0"
