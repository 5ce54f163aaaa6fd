"""stormdesk: dispatch calls and the weather around them, on Spark.

The library lands daily call records and weather API responses, attaches each
folder day's precipitation readings to that day's calls, stores every call
once as a document, and answers document, tabular, hourly-weather, trend and
model queries over the stored calls.  Every job is a DataFrame plan; nothing
is collected to the driver.
"""

__all__ = ["schemas"]
