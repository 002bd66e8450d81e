"""Helpers shared by the text operators."""

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake import storage


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared workspace and read it back.

    Later stages then read finished files instead of computing ``df`` again,
    also after an executor is lost.
    """
    path = storage.new_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_text(make: Callable[[], Callable[[bytes], tuple]], schema: str) -> Callable[[Column], Column]:
    """Column function giving a struct of ``schema`` for every text.

    ``make`` runs once per task and returns the function applied to each text
    as UTF-8 bytes; a null text counts as empty.
    """
    names = StructType.fromDDL(schema).names

    @F.pandas_udf(schema)
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        apply = make()
        for part in texts:
            yield pd.DataFrame([apply(text or b"") for text in part], columns=names)

    return lambda text: run(text.cast("binary"))


_KEPT: dict[object, object] = {}


def kept_in_worker(key: object, build: Callable[[], object]) -> object:
    """``build()``, made once per Python worker and kept for its later tasks; one object at a time."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = build()
    return _KEPT[key]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shipped_file(spark: SparkSession, path: str):
    """Broadcast of a small local file's bytes, so that executors need no copy of it."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def level(value: str, cuts: list[int] | list[str] | None) -> Column:
    """How many of the ``cuts`` lie below ``value``; 0 for null."""
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.lit(sorted({*cuts})), lambda cut: cut < F.col(value)))


def numbered(df: DataFrame, group: str, order: list[str], parts: int = 256) -> DataFrame:
    """``df`` with ``number``, gapless from 0 within each value of ``group``.

    Rows of a group are dealt into ``parts`` and numbered part by part, so that
    a group with much of the table is not one task's work. ``df`` is read
    twice and should be a stored table. Rows equal in all of ``order`` may
    swap numbers.
    """
    dealt = df.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    counts = dealt.groupBy(group, "part").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy(group).orderBy("part")) - F.col("rows")
    within = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
    return (
        dealt.withColumn("within", within)
        .join(counts.select(group, "part", before.alias("before")), [group, "part"])
        .withColumn("number", F.col("before") + F.col("within") - 1)
        .drop("part", "within", "before")
    )


def hash_runs(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` neighbouring codes; codes and hashes are ``uint64``."""
    runs = max(len(codes) - length + 1, 0)
    total = np.full(runs, length, "uint64")
    for i in range(length):
        total = mixed(total ^ codes[i : i + runs])
    return total


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value with its bits well spread."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(29)
