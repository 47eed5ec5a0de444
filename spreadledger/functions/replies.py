"""Parsing captured replies of the order-book endpoint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadledger.schemas import PAYLOAD

REPLIES = T.ArrayType(T.StructType([T.StructField("payload", PAYLOAD)]))


def parse_reply(body: Column | str = "body") -> Column:
    """The reply body parsed as JSON; text that is not exactly one JSON value
    gives NULL. Spark's parser stops after the first value, so the body is read as
    the only element of an array, where anything after it is an error."""
    b = F.col(body) if isinstance(body, str) else body
    replies = F.from_json(F.concat(F.lit("["), b, F.lit("]")), REPLIES, {"mode": "PERMISSIVE"})
    return F.when(F.size(replies) == 1, F.get(replies, 0))


def reply_payload(status: Column | str = "status", body: Column | str = "body") -> Column:
    """The snapshot under ``payload`` of a successful reply (status below 400);
    NULL for errors, NULL or cut-short bodies and replies without a payload object."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s < 400, parse_reply(body)["payload"])
