"""mailyard: contact import and email campaign analytics on Spark.

Every operator is a function from DataFrames to DataFrames. Jobs that change
tables write the next version of each table to a new folder instead of
updating rows in place. Nothing here sends mail or serves requests: outbound
work stops at an outbox table and inbound work starts from recorded delivery
attempts.
"""

__version__ = "0.1.0"
