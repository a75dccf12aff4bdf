"""Query plans: each module composes sources and operators into the jobs of
one layer.  A ``*_job(spark, source_dir)`` function reads the landed tables
of a folder and returns the layer's DataFrame without acting on it."""
