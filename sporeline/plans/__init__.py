"""Composed jobs.  Every public function named after a job takes
``(spark, root)``, reads the stored tables under ``root`` and returns a
DataFrame; the operators they compose live in :mod:`sporeline.operators`."""
