"""Ready-made jobs over the platform's feeds, each a function of ``(spark, base_dir)``."""
