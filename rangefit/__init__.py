"""rangefit: compress vehicle → product-size sheets into exact range rules on Spark.

A size sheet says which product size fits a make, model, year range, body and version (and,
for pickups, cab and bed). rangefit cleans such sheets, expands them into atomic facts,
collapses consecutive years without loss, merges rules further wherever every known fact still
resolves to exactly one rule of its own size, logs each merge decision, and audits any rule
table against the facts. Every step is a DataFrame → DataFrame function.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
