"""carta: a Spark-native engine for tagged map data.

It keeps a mirror of map elements current from change files, builds and filters
point, line and polygon feature layers by tag sets, cuts extracts for regions,
countries and provinces with grid-indexed spatial joins, profiles tag values, and
writes the results, all as DataFrame jobs.
"""

__version__ = "0.1.0"
