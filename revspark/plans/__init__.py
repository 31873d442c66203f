"""Analytics jobs. Each module holds pure DataFrame transforms plus ``*_job(spark, base_dir)`` entry points
that read the raw tables from ``base_dir``."""
