"""Small-business lending analytics on Apache Spark.

Responses from four public feeds are landed as dated snapshots, validated, loaded into raw tables,
staged into typed tables and transformed into marts, features and models.
"""

__version__ = "0.1.0"
