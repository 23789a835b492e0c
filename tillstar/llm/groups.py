"""Group near duplicates into connected components without materializing every link."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.components import connected_components
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize


class UnionFind:
    """Union-find over the rows compared in a single task.

    Each task emits one edge per row, pointing to its root, regardless of how many links it finds.
    """

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for each ``i``."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while (self.roots[self.roots] != self.roots).any():
                self.roots = self.roots[self.roots]


def with_components(
    df: DataFrame, id_column: str, vertex_column: str, edges: DataFrame
) -> DataFrame:
    """Add each row's ``component`` and that component's minimum ``id_column`` as ``component_id``.

    Rows with the same ``vertex_column`` value share a component, and ``edges`` (``a``, ``b``)
    connect vertices.
    """
    labels = materialize(connected_components(edges)).toDF(vertex_column, "component")
    labelled = lookup_join(df, labels, [vertex_column], "left")
    labelled = materialize(
        labelled.withColumn("component", F.ifnull("component", vertex_column))
    )
    component_ids = labelled.groupBy("component").agg(
        F.min(id_column).alias("component_id")
    )
    return lookup_join(labelled, component_ids, ["component"], "left")
