"""The warehouse jobs.

- ``staging``: one current row per key for each input table.
- ``marts``: dimensions, the order fact, daily sales.
- ``quality``: the quality report and the constraint tests.
- ``analytics``: click-stream and sales reports.
- ``history``: customer versions and product price periods.
- ``approx``: sketch-based dashboard figures.
- ``audit``: input profiles and the account of dropped rows.
- ``jobs``: load and stage, build marts, refresh, replay, fact upsert.
- ``exports``, ``generate``, ``models``: file exports, synthetic data, Spark ML models.

Each job has a form over DataFrames and a ``*_at(spark, folder)`` runner over
a folder of stored input tables. ``<query>.sql`` files beside the code state
the expected results as DuckDB SQL for the tests.
"""
