"""prizelake: a Spark-native lake for tournament and prize data.

Landed feed pages, per-game lookups and genre pages are decoded into bronze
tables, cleaned and typed into silver, joined into gold, and published as
staging views, fact tables, quality reports and prize-trend queries.  Every
step is a DataFrame transformation that Catalyst plans and executors run.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
