"""The outcome label that decides whether a landed response is a usable document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cratedig.functions import json

OK = "ok"
IO_ERROR = "io_error"
RATE_LIMITED = "rate_limited"
HTTP_ERROR = "http_error"
EMPTY = "empty"
MALFORMED = "malformed"

# Every label, in the order the rules are tried.
OUTCOMES = (IO_ERROR, RATE_LIMITED, HTTP_ERROR, EMPTY, MALFORMED, OK)

# Failures worth another request in a later crawl.
TRANSIENT = (RATE_LIMITED, IO_ERROR)


def outcome(status: Column, body: Column) -> Column:
    """First rule that applies.

    No status is ``io_error``; 429 is ``rate_limited``; any other non-2xx is
    ``http_error``; a missing or blank body and JSON without children (``{}``,
    ``[]``, a scalar, ``null``) are ``empty``; text that does not parse, and a
    non-empty top-level array, are ``malformed``; a non-empty object is ``ok``.
    """
    text = json.trimmed(body)
    head = F.substring(text, 1, 1)
    ws = "[ \\t\\n\\r]*"
    return (
        F.when(status.isNull(), F.lit(IO_ERROR))
        .when(status == 429, F.lit(RATE_LIMITED))
        .when((status < 200) | (status > 299), F.lit(HTTP_ERROR))
        .when(body.isNull() | body.rlike("(?U)\\A\\s*\\z"), F.lit(EMPTY))
        .when(~json.is_one_value(body), F.lit(MALFORMED))
        .when(head == "{", F.when(text.rlike("^\\{" + ws + "\\}$"), F.lit(EMPTY)).otherwise(F.lit(OK)))
        .when(head == "[", F.when(text.rlike("^\\[" + ws + "\\]$"), F.lit(EMPTY)).otherwise(F.lit(MALFORMED)))
        .otherwise(F.lit(EMPTY))
    )
