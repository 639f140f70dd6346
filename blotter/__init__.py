"""blotter: incident-report analytics on Spark.

Reads police incident exports and lookup tables, sets aside malformed
records, enriches incidents with offence-code and district details and
derives the reports a records team runs over them: counts and rankings by
location and area, domestic arrest tallies, month/hour/year splits, data
quality summaries, version management of revised records, and streaming
variants of the same jobs.

Every operator is a function from DataFrame to DataFrame written with
built-in Spark SQL expressions, so Catalyst can prune, push down and
codegen the whole plan.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming", "models"]
