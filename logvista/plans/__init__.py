"""End-to-end jobs. Each module holds DataFrame-level reports and, for each,
a job function of ``(spark, folder)`` that reads the input tables from that
folder and returns the report DataFrame."""
