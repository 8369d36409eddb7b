"""Bounded samples of labelled texts for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000
SAMPLE_CHARS = 40_000_000


def bounded_sample(labelled: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> list[tuple[str, object]]:
    """(text, label) of about ``rows`` whole texts of at most ``chars`` characters together.

    ``labelled`` has the columns ``doc_id, text, label``. Rows are drawn by a hash of
    ``doc_id`` and text, so the sample doesn't depend on partitioning. If texts
    are long, fewer are drawn, but none is cut.
    """
    known = labelled.where("text is not null and label is not null")
    n, size = known.agg(F.count("*"), F.sum(F.length("text"))).first()
    share = min(1.0, rows / max(n, 1), chars / max(size or 0, 1))
    drawn = known.where((F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) * 2.0**-53) < share)
    return sorted((r["text"], r["label"]) for r in drawn.select("text", "label").toLocalIterator())
