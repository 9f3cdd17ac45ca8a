"""Models fitted with Spark MLlib: customer factors, customer clusters and purchase probability."""
