"""starload: a Spark-native retail warehouse loader.

Turns staged invoice lines into a star schema (customer, product and calendar
dimensions plus a sales fact) and keeps it current from daily batches, with the
profiling and integrity checks a data team runs around those loads.
"""

__version__ = "0.1.0"
