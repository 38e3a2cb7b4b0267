"""Compute the connected components of a graph of any size using DataFrame operations."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from feedgate.functions.columns import explode_entries
from feedgate.llm.frames import join_stored, store
from feedgate.sources.folders import TemporaryFolder
from feedgate.sources.workspace import scratch_folder

LINKS_PER_TASK = 250_000


@dataclass(frozen=True)
class Components:
    """A materialized ``table`` of at most ``max_rows`` rows mapping each ``node`` to its ``component`` (a member's id)."""

    table: DataFrame
    max_rows: int

    def relabel(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the node ids in ``columns`` with their component ids. Isolated nodes keep their own id."""
        for column in columns:
            joined_df = join_stored(
                rows,
                self.table.toDF(column, "_merged"),
                [column],
                "left",
                max_rows=self.max_rows,
            )
            rows = joined_df.withColumn(column, coalesce("_merged", column)).select(
                rows.columns
            )
        return rows


def connected_components(
    edges_df: DataFrame, scratch: TemporaryFolder | None = None
) -> Components:
    """Compute the connected components of the undirected graph with edges ``a``-``b``. Self-loops are ignored.

    Each iteration hashes the nodes with a new seed and contracts every node into its lowest-hash neighbour, itself
    included. This removes a constant fraction of the nodes regardless of topology, so even a long chain converges in
    a logarithmic number of iterations, each on a smaller graph than the last.
    """
    a, b, contractions = col("a"), col("b"), []
    with scratch_folder(edges_df.sparkSession) as temp_folder:
        edges_df = store(edges_df.filter(a != b), temp_folder)
        while n_edges := edges_df.count():
            edges_df = edges_df.coalesce(math.ceil(n_edges / LINKS_PER_TASK))
            neighbours_df = edges_df.select(
                explode_entries(
                    {"node": node, "other": other}
                    for node in (a, b)
                    for other in (a, b)
                )
            )
            min_hash_neighbour = min_by(
                "other", xxhash64(lit(len(contractions)), "other")
            ).alias("component")
            contractions.append(
                Components(
                    store(
                        neighbours_df.groupBy("node").agg(min_hash_neighbour),
                        temp_folder,
                    ),
                    2 * n_edges,
                )
            )
            contracted_df = contractions[-1].relabel(edges_df, "a", "b").filter(a != b)
            edges_df = store(
                contracted_df.select(
                    least(a, b).alias("a"), greatest(a, b).alias("b")
                ).distinct(),
                temp_folder,
            )
        components = (
            contractions.pop()
            if contractions
            else Components(edges_df.toDF("node", "component"), 0)
        )
        while len(contractions) > 1:
            previous = contractions.pop()
            components = Components(
                store(components.relabel(previous.table, "component"), temp_folder),
                previous.max_rows,
            )
        if contractions:
            components = Components(
                components.relabel(contractions[0].table, "component"),
                contractions[0].max_rows,
            )
        return Components(store(components.table, scratch), components.max_rows)
