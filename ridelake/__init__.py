"""Ridership enrichment on Spark.

Daily public-transport ridership, cleaned and enriched with each place's daily
weather and the national holiday calendar, plus the diagnostics and analyses a
data team runs over it.  Every operator is a DataFrame-to-DataFrame function so
that Catalyst plans whole jobs; Python runs only where Spark has no built-in
(Unicode decomposition of distinct place names, remote fetches).
"""

__all__ = ["schemas"]
