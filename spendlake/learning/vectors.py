"""MLlib vectors from SQL values."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """A vector with ``values`` at ascending ``indices``. Only the JSON reader makes one without Python."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    stored = F.struct(*[value.alias(name) for name, value in fields.items()])
    return F.from_json(
        F.to_json(F.struct(stored.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
