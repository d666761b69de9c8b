"""Texts and documents, handled with built-in functions only."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.operators.skew import LookupTable, find_oversized_keys


def null_to_empty(text: Column | str) -> Column:
    """The text, with the empty one for null."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column | str) -> Column:
    """The text with A-Z in lower case and every other character as it is; empty for null."""
    text = null_to_empty(text)
    is_ascii = F.octet_length(text) == F.length(text)
    # lower is many times faster than translate, but would also change letters outside ASCII.
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def split_words(text: Column | str, separator: str) -> Column:
    """The non-empty parts of ``lower_ascii(text)`` between matches of the pattern ``separator``."""
    return F.array_remove(F.split(lower_ascii(text), separator), "")


def index_range(count: Column) -> Column:
    """The array 0, 1, ..., ``count - 1``; empty unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def document_key() -> Column:
    """What identifies a document inside an operator: its ``id``, and a hash that tells texts with one id apart.

    The ``id`` is the ``doc_id``, or else a stand-in at the very top of the range. Texts that differ only in the
    case of A-Z share their stand-in.
    """
    stand_in = (2**63 - 1) - F.shiftrightunsigned(F.xxhash64(lower_ascii("text")), 4)
    number = F.coalesce(F.col("doc_id").cast("bigint"), stand_in)
    return F.struct(number.alias("id"), F.xxhash64("text").alias("text_hash")).alias(
        "key"
    )


def wrap_rows_in_struct(documents: DataFrame, *beside: Column | str) -> DataFrame:
    """Each whole ``row`` as a struct, where its names cannot clash with those of the columns ``beside`` it."""
    return documents.select(*beside, F.struct("*").alias("row"))


def exclude_by_key(documents: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents whose ``key`` is not in ``unwanted``. No text is shuffled while those keys fit a broadcast."""
    rows = wrap_rows_in_struct(documents, document_key())
    return (
        LookupTable(unwanted.select("key"))
        .join(rows, ["key"], "left_anti", unique=True)
        .select("row.*")
    )


def deduplicate_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per ``key``. ``keys`` has that column with the same repeats, so only repeated rows are shuffled."""
    repeated = find_oversized_keys(keys, ["key"], 1)
    if repeated.is_empty:
        return documents
    rows = wrap_rows_in_struct(documents, document_key())
    folded = repeated.join(rows, ["key"], "left_semi").dropDuplicates(["key"])
    return repeated.join(rows, ["key"], "left_anti").unionByName(folded).select("row.*")
