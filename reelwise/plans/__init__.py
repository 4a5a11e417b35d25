"""The jobs: each is a DataFrame-to-DataFrame function plus a ``*_job(spark, folder)``
loader that reads the source tables from ``folder``."""
