"""From links between classes of exact copies to the groups of near duplicates that they form."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.operators.components import connected_components
from flowsieve.operators.lookup import Lookup


def with_component_id(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `root` and `component_id`: the minimum `node` and `first_id` per connected component.

    `classes` has one row per node, and `links` is an edge list with two node columns.
    """
    members = connected_components(links).withColumnRenamed("component", "root")
    components = (
        members.join(classes, "node")
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"), F.count("*").alias("n_members"))
    )
    labels = Lookup.build(components, ["root"], "n_members").attach(
        members, spread_by=["node"]
    )
    return classes.join(labels.drop("n_members"), "node", "left").withColumns(
        {
            "root": F.coalesce("root", "node"),
            "component_id": F.coalesce("component_id", "first_id"),
        }
    )
