"""Connected components of near-duplicate links, each round written to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from campaign_analytics.llm.staging import staged
from campaign_analytics.operators import components


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach, for every node with an edge."""
    return components.connected_components(edges, staged)
