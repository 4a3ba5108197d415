"""ridewell: an incremental ride-booking warehouse built on Spark DataFrames.

The library lands operational extracts (riders, drivers, vehicles, rides) in
day-partitioned tables, merges them by key, builds staging tables, customer and
driver dimensions, a wide ride fact and two marts, turns saved lender web pages
into statistics rows, and runs the reports and data-quality checks a ride
business asks of that data.

Layout:

* ``functions``  column expressions (phone cleaning, ride dates, durations, page tokens)
* ``operators``  reusable DataFrame operators (key resolution, merges, marks, checks, sketches)
* ``sources``    reading source tables and writing warehouse tables
* ``plans``      pure transforms: DataFrames in, DataFrame out
* ``streaming``  Structured Streaming forms of the loads and totals
* ``jobs``       runnable entry points of the form ``job(spark, source_dir, **params)``
"""

__version__ = "0.1.0"
