"""Column functions shared by the jobs.  Most are JVM-side expressions; the
Unicode text key is an Arrow-batched pandas UDF because Spark has no
built-in Unicode normalization or full case folding."""

from prizelake.functions.dates import strict_date, utc_date
from prizelake.functions.keys import surrogate_key

__all__ = ["strict_date", "utc_date", "surrogate_key"]
