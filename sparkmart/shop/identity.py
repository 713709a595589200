"""Cross-device identity resolution based on account sign-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.labels import is_known
from sparkmart.operators.components import connected_components
from sparkmart.operators.joins import lookup
from sparkmart.sources.scratch import materialize

# These prefixes prevent device and account ID collisions and sort devices before accounts.
_DEVICE_PREFIX = "d"
_ACCOUNT_PREFIX = "u"


def shopper_identity_stitching(events: DataFrame) -> DataFrame:
    """Assign each device an identity from its connected component in the device-account graph.

    ``identity_id`` is the component's minimum device ID. Devices with no known account use their
    own ID.
    """
    account = F.when(
        is_known(F.col("user_id")), F.concat(F.lit(_ACCOUNT_PREFIX), "user_id")
    )
    edges = materialize(
        events.select(
            F.concat(F.lit(_DEVICE_PREFIX), "user_pseudo_id").alias("node"),
            account.alias("account"),
        ).distinct()
    )
    nodes = connected_components(edges, "node", "account")
    component_sizes = nodes.groupBy("component").agg(
        F.count_if(F.col("node").startswith(_DEVICE_PREFIX)).alias("devices"),
        F.count_if(F.col("node").startswith(_ACCOUNT_PREFIX)).alias("accounts"),
    )
    devices = edges.select("node").distinct()
    return devices.join(
        lookup(nodes, component_sizes, ["component"]), "node", "left"
    ).select(
        F.substr("node", F.lit(2)).alias("user_pseudo_id"),
        F.substr(F.coalesce("component", "node"), F.lit(2)).alias("identity_id"),
        F.coalesce("devices", F.lit(1)).alias("devices"),
        F.zeroifnull("accounts").alias("accounts"),
    )
