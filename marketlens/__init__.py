"""Marketplace order analytics on Spark.

Cleans raw marketplace extracts (sellers, orders, products, geolocation),
reduces postal-code samples to centroids, measures seller-to-customer shipping
distance and reports revenue by seller state and product category, plus a set
of sales, review, delivery and data-quality reports. Every job is a DataFrame
plan, so the same code runs on one machine or on a cluster.
"""

__version__ = "0.1.0"
