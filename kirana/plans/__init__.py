"""Batch jobs.  Pure ``DataFrame -> DataFrame`` transformations, plus ``*_job``
functions that read the tables under a root folder and run one job."""
