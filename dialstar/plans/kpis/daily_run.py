"""Daily pipeline from the source system through staging and the warehouse to the KPI mart."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialstar.business import BUSINESS_DATE
from dialstar.functions.amounts import REVENUE_TOTAL, cast_or_zero
from dialstar.plans.kpis.mart import publish_kpis, scorecard
from dialstar.plans.kpis.subscriber_base import reporting_period
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.staging.extract import NEXT_RUN_TIME, stage_customer_changes
from dialstar.plans.staging.usage_files import stage_cdr_files
from dialstar.plans.warehouse.incremental import apply_increment
from dialstar.plans.warehouse.star import StoredStar
from dialstar.session import run_concurrently
from dialstar.sources.inputs import Inputs
from dialstar.sources.schemas import STAGED_TABLES
from dialstar.sources.scratch import new_shared_path
from dialstar.sources.store import Store


def source_to_mart_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = NEXT_RUN_TIME,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Stage the day's customer changes and usage files, load them, and publish the KPI tables.

    ``work_dir`` holds the ``staging``, ``warehouse`` and ``mart`` stores. The first run bootstraps
    them from the staged tables in ``data_dir``. Each step is incremental and commits independently,
    so an interrupted run is safe to retry. Returns the scorecard, with each month's
    ``revenue_change`` relative to the previous version of the mart.
    """
    root = str(work_dir or new_shared_path(spark, "run"))
    staging_dir = f"{root}/staging"
    mart_dir = f"{root}/mart"

    def load_and_publish() -> None:
        staging = Staging(spark, staging_dir)
        warehouse = Store(spark, f"{root}/warehouse")
        apply_increment(warehouse, staging, None)
        period = reporting_period(as_of)
        publish_kpis(
            Store(spark, mart_dir), StoredStar(warehouse), staging.customers, period
        )

    if not Store(spark, staging_dir).version:
        _copy_staged_tables(
            Inputs(spark, data_dir, verify=True), Store(spark, staging_dir)
        )
    if not Store(spark, mart_dir).version:
        load_and_publish()
    prev_revenue = (
        Store(spark, mart_dir).read("monthly_arpu").select("month", "revenue")
    )

    stage_customer_changes(spark, data_dir, staging_dir, run_time)
    stage_cdr_files(spark, data_dir, staging_dir)
    load_and_publish()

    joined = scorecard(Store(spark, mart_dir)).join(
        prev_revenue.toDF("month", "was"), "month", "left"
    )
    revenue_change = (col("revenue") - cast_or_zero("was", REVENUE_TOTAL)).cast(
        REVENUE_TOTAL
    )
    return joined.withColumn("revenue_change", revenue_change).drop("was")


def _copy_staged_tables(inputs: Inputs, staging: Store) -> None:
    copy_tasks = [
        partial(staging.append, table.name, inputs.read(table))
        for table in STAGED_TABLES
    ]
    run_concurrently(staging.spark, copy_tasks)
    staging.commit()
