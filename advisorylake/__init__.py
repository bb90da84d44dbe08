"""Vulnerability-advisory feeds kept current with Spark.

Readers for landed OSV, GitHub, NVD, EPSS and exploit-listing data
(``sources``), column expressions (``functions``), DataFrame operators
(``operators``), stored tables and run bookkeeping (``sinks``), one function
per query plus the feed sync jobs (``plans``), and streaming jobs
(``streaming``).
"""
