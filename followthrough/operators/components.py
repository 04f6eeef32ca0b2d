"""Connected components by randomized contraction.

Implements the algorithm of Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local
contractions" (2018). Each iteration merges every node into the node with the lowest hash within two
hops. A star of any size takes one iteration, and a path of a million edges takes about ten.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from followthrough.operators.skew import salted_join
from followthrough.sources.scratch import (
    materialize,
    materialize_in,
    create_scratch_folder,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with a representative node of its `component`, omitting nodes that only have self-loops.

    `edges` has two columns of the same type and is treated as undirected. The result is materialized, and
    intermediate tables are cleaned up.
    """
    spark = edges.sparkSession
    with create_scratch_folder(spark) as folder:
        checkpoint = partial(materialize_in, folder, spark)
        edges = checkpoint(_simplify_edges(edges.toDF("a", "b")))
        leader_mappings = []
        while edges.count():
            leaders = checkpoint(_elect_leaders(edges, seed=len(leader_mappings)))
            leader_mappings.append(leaders)
            edges = checkpoint(
                _simplify_edges(
                    _relabel_endpoint(
                        checkpoint(_relabel_endpoint(edges, "a", leaders)), "b", leaders
                    )
                )
            )

        components = (leader_mappings.pop() if leader_mappings else edges).toDF(
            "node", "component"
        )
        for leaders in reversed(leader_mappings):
            leader_components = components.withColumnRenamed("node", "leader")
            labelled = salted_join(
                leaders, leader_components, ["leader"], ["node"], "left"
            )
            components = labelled.select(
                "node", coalesce("component", "leader").alias("component")
            )
        return materialize(components)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader, the node with the lowest hash within two hops."""
    directed_edges = edges.union(edges.select("b", "a"))
    min_hash_endpoint = least(
        *(
            struct(
                xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("end")
            )
            for endpoint in "ab"
        )
    )
    one_hop_candidates = directed_edges.groupBy("b").agg(
        F.min(min_hash_endpoint).alias("candidate")
    )
    two_hop_candidates = salted_join(directed_edges, one_hop_candidates, ["b"], ["a"])
    return two_hop_candidates.groupBy(col("a").alias("node")).agg(
        F.min("candidate")["end"].alias("leader")
    )


def _relabel_endpoint(edges: DataFrame, endpoint: str, leaders: DataFrame) -> DataFrame:
    """Replace the given endpoint of every edge with that node's leader."""
    joined = salted_join(
        edges, leaders.withColumnRenamed("node", endpoint), [endpoint], ["a", "b"]
    )
    return joined.withColumn(endpoint, col("leader")).select("a", "b")
