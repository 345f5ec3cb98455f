"""Run sandboxed ad hoc SQL on the archive, scoped to a tenant and date range."""

import re
from collections.abc import Mapping
from datetime import date

from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.sources.archive import Archive
from clickloom.sources.tables import create_empty_df

VIEW_NAME = "ad_events"
MAX_RANGE_DAYS = 366

_STATEMENT_COLUMNS = (
    "statement_id",
    "tenant_id",
    "start_date",
    "end_date",
    "sql_text",
    "parameters",
)
_STATEMENT_RESULT_SCHEMA = (
    "statement_id BIGINT, refusal STRING, label STRING, answer BIGINT"
)

# Allow plan leaf nodes that read no stored data. Block nodes that run arbitrary code or expose host information.
_ALLOWED_LEAF_NODES = {
    "Range",
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "CTERelationRef",
    "UnionLoopRef",
}
_HOST_ACCESS_PATTERN = re.compile(
    r'"class":"org\.apache\.spark\.sql\.'
    r"(hive\.|[\w.]*(ScriptTransformation|CallMethodViaReflection|CurrentUser|InputFile))"
)
_SANDBOX_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.runSQLOnFiles": "false",
    # Prevent queries from reading environment variables or config values through substitutions like ${env:NAME}.
    "spark.sql.variable.substitute": "false",
}


def query_archive(
    spark: SparkSession,
    archive_dir: str,
    sql: str,
    tenant_id: str,
    first_day: date,
    last_day: date,
    parameters: Mapping[str, object] | None = None,
    max_range_days: int = MAX_RANGE_DAYS,
) -> DataFrame:
    """Run one read-only query against `ad_events`, a view of the tenant's events in an inclusive date range.

    `parameters` are bound to `:name` markers, never interpolated into the SQL. Raises `PermissionError`
    for any other table or view, any command, or a range longer than `max_range_days`.
    """
    range_days = (last_day - first_day).days + 1
    if not 0 < range_days <= max_range_days:
        raise PermissionError(
            f"A query may cover 1 to {max_range_days} days, not {range_days}."
        )
    # Use a separate session to isolate temp views between tenants.
    session = spark.newSession()
    for name, value in _SANDBOX_CONF.items():
        session.conf.set(name, value)
    tenant_events = Archive.existing(session, archive_dir).scan(
        tenant_id, first_day, last_day
    )
    sql_args = dict(parameters or {})
    _validate_sandboxed_query(session, sql, sql_args, tenant_events.schema)
    tenant_events.createOrReplaceTempView(VIEW_NAME)
    return session.sql(sql, sql_args)


def run_statements(
    statements: DataFrame, archive_dir: str, output_dir: str
) -> DataFrame:
    """Run each analyst SQL statement as a separate Spark query and return the results or errors.

    Each statement must return `label` and `answer` columns. A rejected or failed statement produces one
    row with the error in `refusal` and does not stop the batch. Results are written to `output_dir`,
    which must not already exist.
    """
    spark = statements.sparkSession
    schema = StructType.fromDDL(_STATEMENT_RESULT_SCHEMA)

    def append_result(df: DataFrame, statement_id: int) -> None:
        df.withColumn("statement_id", F.lit(statement_id)).to(schema).write.mode(
            "append"
        ).parquet(output_dir)

    create_empty_df(spark, schema).write.parquet(output_dir)
    for (
        statement_id,
        tenant_id,
        first_day,
        last_day,
        sql,
        parameters,
    ) in statements.select(*_STATEMENT_COLUMNS).toLocalIterator():
        try:
            if not (tenant_id and first_day and last_day):
                raise PermissionError(
                    "A query needs a tenant and both ends of its range."
                )
            result = query_archive(
                spark, archive_dir, sql, tenant_id, first_day, last_day, parameters
            )
            append_result(
                result.selectExpr("string(label) AS label", "bigint(answer) AS answer"),
                statement_id,
            )
        except (PermissionError, PySparkException) as error:
            error_message = (
                str(error)
                if isinstance(error, PermissionError)
                else f"The query failed: {error.getCondition()}."
            )
            append_result(
                spark.range(1).select(F.lit(error_message).alias("refusal")),
                statement_id,
            )
    return spark.read.schema(schema).parquet(output_dir)


def _validate_sandboxed_query(
    session: SparkSession, sql: str, sql_args: dict, schema: StructType
) -> None:
    """Analyze the query against an empty view, rejecting commands, other data sources and host access."""
    create_empty_df(session, schema).createTempView(VIEW_NAME)
    try:
        # `session.sql` executes commands eagerly, so first check that this parses as a query. Called
        # directly, the parser uses the caller's config, so break up `${` to prevent variable substitution.
        session._jsparkSession.sessionState().sqlParser().parseQuery(
            sql.replace("${", "$ {")
        )
        plan = session.sql(sql, sql_args)._jdf.queryExecution().analyzed()
    except ParseException as error:
        raise PermissionError("Only a single, well-formed query is allowed.") from error
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        raise PermissionError(f"A query may read only {VIEW_NAME}.") from error

    for subplan in [plan, *_scala_seq_to_list(plan.subqueriesAll())]:
        if not _has_only_allowed_leaves(subplan):
            raise PermissionError(f"A query may read only {VIEW_NAME}.")
        if _HOST_ACCESS_PATTERN.search(subplan.toJSON()):
            raise PermissionError(
                "A query may not run scripts or Java code, or ask about the host."
            )


def _has_only_allowed_leaves(plan) -> bool:
    if plan.nodeName() == "View":
        return plan.desc().identifier().unquotedString() == VIEW_NAME
    children = _scala_seq_to_list(plan.children())
    return (
        all(map(_has_only_allowed_leaves, children))
        if children
        else plan.nodeName() in _ALLOWED_LEAF_NODES
    )


def _scala_seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]
