"""caretrail: clinical analytics over HL7 FHIR R4 records on Apache Spark.

Reads bundle files and bulk exports into nested and flat resource tables, computes population
reports, checks their quality and publishes them as views, tables and CSV files, in batch or
as streams, with built-in DataFrame operations.
"""
