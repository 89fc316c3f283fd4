"""voltspan: interval-event demand analytics on Spark.

Turns raw charging-session exports into clean sessions, a dense hourly demand
panel per station, past-only features, backtests, forecasts and driver
segments, all as DataFrame operators that Catalyst can plan end to end.
"""

__version__ = "0.1.0"
