"""dwellscope: Wi-Fi location analytics on Apache Spark.

Device position readings ("pings") are matched against polygon areas on a
flat floor plan to answer three families of questions:

* dwell  - when was each device first and last seen, overall and inside
  each area of a route, and how long did it stay;
* routes - which devices first entered the areas of a route in order,
  stored as origin-destination cases;
* arrivals - how many devices first appeared in each area per hour.

Everything is expressed with DataFrame operations and built-in Spark SQL
functions, so Catalyst plans it and whole-stage codegen runs it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
