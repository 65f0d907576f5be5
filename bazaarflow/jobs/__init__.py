"""Runnable jobs: each takes ``(spark, raw_dir)`` -- a session and the folder holding the
raw exports -- reads the exports with their declared schemas and returns a DataFrame.
Jobs that store tables write them into the pipeline namespace (see ``context``)."""
