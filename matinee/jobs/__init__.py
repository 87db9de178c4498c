"""End-to-end batch jobs.

A job reads its inputs from paths, publishes its tables to the ``Store`` at ``output``, and returns the
published ``Version``, whose ``report`` holds the run's metrics and metadata.
"""
