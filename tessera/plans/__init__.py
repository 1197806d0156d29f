"""End-to-end jobs ``job(spark, root) -> DataFrame`` over the raw tables stored under ``root``."""
