"""Retail warehouse jobs on Spark.

Loads the shop's order table and five landed feeds (customers, products,
shipping, payments, web events), stages them by arrival order, publishes
dimensions, an order fact and daily sales, and checks the results, all as
Spark DataFrame and SQL plans.

Sub-packages:

- ``functions``: column expressions (text folding, country names, revenue,
  schema conforming).
- ``operators``: reusable DataFrame operators (keep-first/keep-last
  deduplication, key joins, orphan search, versioned history, sketches).
- ``sources``: readers, writers and the warehouse catalog.
- ``plans``: the named jobs, each a function from tables to a DataFrame.
- ``streaming``: Structured Streaming versions of the staging jobs.
"""

__version__ = "0.1.0"
