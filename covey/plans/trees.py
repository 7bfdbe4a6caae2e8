"""Build and save a merge tree (dendrogram) so it can be cut at any k without refitting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from covey.operators.hierarchy import WARD, cut_tree, merge_tree
from covey.sources.output import Output


def store_tree(points: DataFrame, output: Output, linkage: str = WARD) -> DataFrame:
    """Write the merge tree to ``merges`` and its leaf ids to ``leaves``, and return the merges."""
    merges = output.replace("merges", merge_tree(points, linkage))
    output.replace("leaves", points.select("id"))
    return merges


def cut_stored_tree(output: Output, k: int) -> DataFrame:
    """Cut the tree in ``output`` into ``k`` clusters and return ``(id, cluster_no)``, without reading features."""
    return cut_tree(output.read("leaves"), output.read("merges"), [k]).select(
        "id", "cluster_no"
    )
