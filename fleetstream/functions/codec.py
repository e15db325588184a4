"""Notification batch codec: Base64 of a zlib stream of UTF-8 JSON lines.

Spark has Base64 but no zlib, so both directions run as Arrow-batched pandas
UDFs.  Decoding never raises and never hangs: a value that cannot be decoded
yields a reason instead of text.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

# Ship this module's code with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BASE64_BODY = re.compile(r"[A-Za-z0-9+/\-_]*")
_URL_SAFE = str.maketrans("-_", "+/")

NO_VALUE = "no_value"
BAD_BASE64 = "bad_base64"
BAD_ZLIB = "bad_zlib"
BAD_UTF8 = "bad_utf8"

# Decoded texts are many times larger than their batches; they are handed on
# as soon as so many characters have come together.
PIECE_CHARS = 1 << 22


def decode_batch(value: str | None) -> tuple[str | None, str | None]:
    """Return (reject reason, None) or (None, decoded text) for one batch."""
    if value is None or value == "":
        return NO_VALUE, None
    body = value.rstrip("=")
    if len(value) - len(body) > 2 or not _BASE64_BODY.fullmatch(body) or len(body) % 4 == 1:
        return BAD_BASE64, None
    body = body.translate(_URL_SAFE)
    try:
        raw = base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return BAD_BASE64, None
    inflater = zlib.decompressobj()
    try:
        data = inflater.decompress(raw)
        data += inflater.flush()
    except zlib.error:
        return BAD_ZLIB, None
    if not inflater.eof:
        return BAD_ZLIB, None
    try:
        return None, data.decode("utf-8")
    except UnicodeDecodeError:
        return BAD_UTF8, None


def encode_batch(lines) -> str:
    """Standard Base64 of a default-level zlib stream of LF-joined lines."""
    text = "\n".join(lines)
    return base64.b64encode(zlib.compress(text.encode("utf-8"))).decode("ascii")


def decoded_pieces(values: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Reason and text of every batch, in tables that stay small however many batches come at once."""
    for batches in values:
        decoded, chars = [], 0
        for place, value in enumerate(batches, 1):
            decoded.append(decode_batch(value))
            chars += len(decoded[-1][1] or "")
            if chars >= PIECE_CHARS or place == len(batches):
                yield pd.DataFrame(decoded, columns=["reason", "text"], dtype=object)
                decoded, chars = [], 0


@pandas_udf(StructType([StructField("reason", StringType()), StructField("text", StringType())]))
def inflate_batches(values: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    return decoded_pieces(values)


@pandas_udf(StringType())
def deflate_lines(lines: pd.Series) -> pd.Series:
    return pd.Series([encode_batch(list(batch)) for batch in lines])
