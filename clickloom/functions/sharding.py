"""Partition keys and shard assignment for the event log."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def campaign_partition_key(tenant_id: Column, campaign_id: Column) -> Column:
    """Build a partition key that routes a tenant's campaign to a single shard.

    The pair is hashed as a JSON array so that IDs containing a separator, or a null campaign, cannot
    cause a collision with another pair.
    """
    return F.sha2(F.to_json(F.array(tenant_id, campaign_id)), 256)


def shard_for_key(partition_key: Column, shard_count: Column | int) -> Column:
    """Assign a key to a shard using equal ranges over the first 32 bits of its MD5 hash."""
    hash_prefix = F.conv(F.md5(partition_key).substr(1, 8), 16, 10).cast("long")
    return F.shiftright(hash_prefix * shard_count, 32).cast("int")
