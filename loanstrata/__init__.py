"""Loan portfolio and credit risk analytics on Apache Spark.

Loan exports are ingested into a *bronze* layer, cleaned into a typed *silver* layer and aggregated
into *gold* marts. Quality checks, dashboard reports, risk analyses, models and the jobs that consume
the servicing feed all build on those layers.
"""

__version__ = "0.1.0"
