"""A key that tells documents apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key() -> Column:
    """64 bits from doc_id and text: documents with a repeated or NULL id keep apart unless their texts are equal too.

    It is worked out anew wherever it is needed, so no table has to be written to keep it the same.
    """
    return F.xxhash64(F.col("doc_id"), F.col("text"))
