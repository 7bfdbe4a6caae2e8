"""Size limits for broadcasts and per-task data.

Each limit is a Spark config setting, for example ``--conf spark.covey.taskRows=500000``. Limits affect how
work is partitioned, never which rows are processed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """An integer Spark config setting with a default value."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session of ``df``, or the default if unset."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum size of a broadcast table, measured as rows times values per row.
BROADCAST_VALUES = Limit("spark.covey.broadcastValues", 2_000_000)

# Maximum rows per key that a task processes at once; larger keys are split or salted.
TASK_ROWS = Limit("spark.covey.taskRows", 100_000)

# Minimum number of rows that justifies a separate task in distance computations.
MIN_TASK_ROWS = Limit("spark.covey.minTaskRows", 1_000)

# Maximum entries in the tile index sent to tasks; above this, each entry covers a region of several tiles.
MAX_TILES = Limit("spark.covey.maxTiles", 65_536)

# Maximum clusters in the pairwise linkage distance matrix held by one task.
PANEL_CLUSTERS = Limit("spark.covey.panelClusters", 2_200)

# Maximum edges for computing connected components in one task; larger graphs are contracted first.
TASK_EDGES = Limit("spark.covey.taskEdges", 1_000_000)

# Nodes per side of a t-SNE density grid, a multiple of 32; larger embeddings use multiple grids.
GRID_SIDE = Limit("spark.covey.gridSide", 512)

# Maximum tasks per stage; above this, each task processes several bounded groups.
MAX_PARTITIONS = 200_000
