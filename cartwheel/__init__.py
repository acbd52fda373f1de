"""cartwheel: a Spark-native batch and streaming job for marketplace order data.

The package reads the nine raw exports of an order-processing system (orders,
customers, geolocation, order lines, payments, reviews, products, sellers and a
category lookup), cleans them, checks each against a declared data-quality
contract, computes window analytics, builds a star-schema warehouse and reports
on it.  Everything is expressed with DataFrame and SQL operators so that Spark's
optimizer plans the work and it scales with the cluster.
"""

__version__ = "0.2.0"

__all__ = ["__version__"]
