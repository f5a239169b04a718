"""Whole jobs.  Each public function takes ``(spark, tables_dir)`` and returns a
DataFrame; jobs that maintain tables also write them under the shared folder
and return what they wrote, read back."""
