"""The study's analyses as named jobs.

Each public function takes ``(spark, data_dir)`` -- the folder holding the
study's Parquet tables -- and returns a lazy DataFrame.  ``eyeflow.plans.jobs``
adds the steps that write the tables a run produces.
"""
