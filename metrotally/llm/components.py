"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from metrotally.llm.tables import stored
from metrotally.operators import components


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node, with the links stored between steps."""
    return components.connected_components(links, keep=lambda edges: stored(edges, "links"))
