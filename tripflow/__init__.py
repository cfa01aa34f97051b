"""Taxi trip analytics on Spark.

Loads raw yellow-taxi trip exports of three historical layouts into one typed
lake, counts zone activity per day, replays trips as ongoing-trip events,
consumes message topics, and trains, tracks and serves a trip-duration model.
Every job is expressed with DataFrame operations so Catalyst plans and
distributes the work.
"""

__version__ = "0.1.0"
