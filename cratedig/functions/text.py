"""Name normalisation for matching recordings across documents."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_name(name: str | None) -> str | None:
    """NFKC form, case-folded, trimmed, inner white space runs made one space."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


def norm_name(name: Column) -> Column:
    """Vectorised (Arrow batch) column form of :func:`normalise_name`.

    Spark has no Unicode NFKC or full case folding built in, so this is the one
    per-value Python helper of the library.  The UDF body is defined here so
    that it ships to Python workers by value, without importing this package.
    """

    def normalise_batch(names):
        import unicodedata as ud

        return names.map(lambda s: " ".join(ud.normalize("NFKC", s).casefold().split()),
                         na_action="ignore")

    return F.pandas_udf(normalise_batch, "string")(name)
