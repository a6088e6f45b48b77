"""fieldstat: survey-collection analytics on Apache Spark.

Builds deduplicated, typed and privacy-masked silver tables from raw survey
extracts, a gold star schema, weighted statistics, data-quality gates,
questionnaire rules and fieldwork jobs, all as DataFrame / Spark SQL /
Structured Streaming work.
"""

__all__ = ["jobs", "session"]
