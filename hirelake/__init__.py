"""hirelake: hiring-data reports and loads on Spark DataFrames.

The library keeps three stored tables (``hired_employees``, ``departments``,
``jobs``), loads them from uploaded CSV records and from a dated landing
zone, backs them up to Avro and restores them, and reports quarterly hires
per department and job and the departments that hire above the mean.

Every step is a DataFrame transformation planned by Catalyst; reads and
writes sit at the edges, and paths, databases, dates and the clock are
arguments.
"""

__all__ = ["schemas"]
