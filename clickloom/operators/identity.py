"""Identity resolution across a shopper's guest and account ids.

Ids that occur in the same session are linked, and each connected component is one shopper.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.domain import SHOPPER_KEY, SESSION_KEY
from clickloom.operators.components import contract_to_stars
from clickloom.operators.joins import join_lookup
from clickloom.runtime import materialize


def stitch_identities(events: DataFrame) -> DataFrame:
    """Map each user id to its `shopper_id` (the minimum id in its component) and `group_size`."""
    session_columns = ["tenant_id", "session_id"]
    user_sessions = materialize(
        events.filter((F.col("tenant_id") != "") & (F.col("user_id") != ""))
        .select(*SESSION_KEY)
        .distinct()
    )
    shared_sessions = (
        user_sessions.filter(F.col("session_id") != "")
        .groupBy(*session_columns)
        .agg(F.min("user_id").alias("smaller"), F.count("*").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    edges = join_lookup(
        user_sessions, shared_sessions, session_columns, "inner"
    ).filter(F.col("user_id") != F.col("smaller"))
    components = contract_to_stars(
        edges.withColumnRenamed("user_id", "node"), ["tenant_id"]
    )
    components = components.withColumnRenamed("node", "user_id")

    group_sizes = components.groupBy(
        "tenant_id", F.col("smaller").alias("shopper_id")
    ).agg((F.count("*") + 1).alias("group_size"))
    users = join_lookup(
        user_sessions.select(*SHOPPER_KEY).distinct(), components, SHOPPER_KEY
    )
    users = users.select(
        *SHOPPER_KEY, F.coalesce("smaller", "user_id").alias("shopper_id")
    )
    return join_lookup(users, group_sizes, ["tenant_id", "shopper_id"]).fillna(
        1, ["group_size"]
    )
