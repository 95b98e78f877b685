"""An order data warehouse for an online marketplace, built on PySpark.

Every job is a function that takes a Spark session and a table source and returns a DataFrame.
"""
