"""What tells documents apart: their doc_id, or their text where they have none."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key() -> Column:
    """The doc_id; of a row without one, a hash of its text from 2**62 on, so that it sorts after usual ids."""
    stand_in = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col("doc_id").cast("long"), stand_in)
