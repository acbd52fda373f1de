"""The jobs: cleaning, analytics, warehouse, reports, checks and the whole pipeline.

Each module holds DataFrame-to-DataFrame functions and, at its end, the
ready-made jobs that take ``(spark, source_dir)``.
"""
