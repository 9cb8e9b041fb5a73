"""Runnable jobs over a landing folder, one function per query, each ``(spark, landing_dir)``."""
