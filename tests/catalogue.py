"""Catalogue of batch jobs and their DuckDB reference queries."""

from gridorders.analytics import sql as analytics_sql
from gridorders.jobs import batch_jobs
from gridorders.plans import sql as plans_sql
from gridorders.quality import sql as quality_sql

_SQL_CONSTANTS = {**vars(plans_sql), **vars(quality_sql), **vars(analytics_sql)}

JOBS = batch_jobs()
