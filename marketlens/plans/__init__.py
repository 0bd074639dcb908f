"""The jobs. Each module holds frame-level functions plus ``run_*`` functions
of ``(spark, folder)`` that read the raw tables from a folder:

cleaning   sellers, orders, products, zip centroids
facts      shipment facts, distances, per-state distance reports
revenue    payments per state and category, pivots, shares, item revenue
quality    cleaning profiles, missing values, duplicates, integrity, outliers
sales      monthly value, running and month-over-month revenue, sellers, baskets, payments
customers  spend, RFM, cohorts, repeat buyers, delivery times and lateness
reviews    scores by delay, category and seller, answer times, words, latest review
geography  canonical zip cities, delivery hubs (k-means)
reach      estimated audiences, heavy-hitter sellers, seller-person components
logistics  hand-off punctuality, freight per km
staging    staged tables and the published report, restart-safe
ingest     quarantine ingest, monthly order upserts, CSV round trip
models     low-review risk, delivery time, demand forecast, review sentiment
"""
