"""Queries that inspect the raw lines of incoming files (``census_lines``) before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from areashift.periods import study_calendar
from areashift.plans.study import Study
from areashift.runtime import materialize
