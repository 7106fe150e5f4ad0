"""Connected components, with every step written to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgemetrics.llm.staging import written
from forgemetrics.operators import components


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and component (the least node reachable) of every node that has an edge (a, b)."""
    return components.connected_components(edges, written)
