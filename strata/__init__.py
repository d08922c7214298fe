"""strata: a config-driven bronze -> silver -> gold batch pipeline on Apache Spark.

Raw feed files are appended to bronze tables with lineage columns, cleaned into
silver tables (NULL checks, mixed-format dates, de-duplication, key formats and a
quarantine for rejected rows) and aggregated into gold metrics. Every step is a
DataFrame -> DataFrame function, so Catalyst plans, prunes and pushes down the
whole chain.
"""

__version__ = "0.1.0"
