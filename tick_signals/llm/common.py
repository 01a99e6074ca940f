"""Shared helpers of the text operators: staged tables, loading, word bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tick_signals.session import run_dir

#: Characters that separate words: space and the ASCII controls 09 to 0D.
WORD_GAP = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One landed Parquet table (a file or a folder)."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a re-computation,
    and values that depend on task placement stay fixed from here on.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def column_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores where ``df`` already has such a column."""
    taken = {name.lower() for name in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def words_of(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8 bytes with A-Z lower-cased.

    ``bytes.lower`` changes only A-Z and ``bytes.split`` splits exactly at
    space and 09 to 0D, so other letters and other white space stay as they are.
    """
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def sha256_hex(text) -> F.Column:
    """Lower-case hex SHA-256 of a string column's UTF-8 bytes."""
    return F.sha2(text, 256)
