"""The documents table and the word rules the operators share.

Words are counted on UTF-8 bytes: ``bytes.lower`` changes only A-Z and ``bytes.split``
cuts exactly at blanks and the control characters 0x09-0x0D, which never occur inside a
multi-byte character, so texts need no decoding.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table, spread


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table, spread over the task slots when it is one small file."""
    return spread(read_table(spark, data_dir, "documents"))


def text_bytes(text: str = "text"):
    """Column ``text`` as UTF-8 bytes; null is empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def fold(doc_id: str, modulus: int):
    """Stable fold number of a document: crc32 of its id as text (null: empty) modulo ``modulus``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % modulus


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
