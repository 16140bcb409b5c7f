"""bazaarflow: a Spark engine for a multi-channel sales warehouse.

Raw marketplace and wholesale feeds are staged into one schema,
aggregated into a date-by-SKU sales fact, turned into product and date
dimensions and a dense calendar, checked, reconciled and reported as
KPIs.  Every step is a lazy DataFrame function of built-in Spark
expressions; :mod:`bazaarflow.plans.jobs` wires them into runnable jobs.
"""

__version__ = "0.1.0"
