"""Collect shuffle metrics from executed Spark query plans."""

from pyspark.sql import DataFrame

from clickloom.runtime import sql_settings

_NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` with automatic broadcast joins and AQE disabled, and return the number of shuffled rows."""

    def sum_shuffle_records(plan) -> int:
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        child_total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    with sql_settings(df.sparkSession, _NO_BROADCAST_CONF):
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())
