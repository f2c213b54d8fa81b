"""Structured Streaming jobs over the event log: the station views, paired
trips, the busiest station and hourly activity."""
