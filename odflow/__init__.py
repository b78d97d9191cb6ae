"""odflow: origin-destination trip flows on Spark.

Loads raw bike-share OD exports into layered tables, audits station keys,
types and enriches trips, computes per-station departures, arrivals and net
flow, ranks the station-days to restock first and trains a departure-demand
model with Spark MLlib. See the README for the list of jobs.
"""
