"""DataFrame -> DataFrame steps.

Operators never collect table data to the driver.  Aggregations run with
map-side partial aggregation, per-key winners are aggregates rather than
sorted windows, top-k per group is a ranked window that Spark trims on both
sides of the shuffle, and full rankings get gap-free positions from a
range-partitioned sort instead of a single-partition window.
"""
