"""Token totals by source, language and tokenizer version, kept current by signed changes.

An insert counts up, a delete counts down, and a revised document is a delete of
its old text with an insert of the new one. Each batch of changes is reduced to a
few signed sums and committed under its id. Totals add up the committed batches,
so they never need the documents again. Committing a batch twice changes nothing.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.sources import versioned

KEY = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, documents bigint, tokens bigint"
#: How the rank files of byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_pair_counter(path: str) -> Callable[[Column], Column]:
    """A token counter for the byte-pair vocabulary in a rank file; null counts zero."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import tiktoken

        coder = tiktoken.Encoding("counted", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for texts in batches:
            yield pa.array([len(coder.encode_ordinary(t.as_py() or "")) for t in texts], pa.int64())

    return F.arrow_udf(count, "bigint", F.ArrowUDFType.SCALAR_ITER)


def default_counters(folder: str | None = None) -> dict[str, Callable[[Column], Column]]:
    """Counters by tokenizer version, from the vocabulary folder (by default ``TOKENIZER_DIR``)."""
    name = "byte_bpe_50k"
    return {name: byte_pair_counter(os.path.join(folder or os.environ["TOKENIZER_DIR"],
                                                 f"{name}.tiktoken"))}


def signed_totals(changes: DataFrame, counters: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Sum up changes (source, lang, text, sign) by source, language and tokenizer version.

    ``sign`` is 1 for an insert and -1 for a delete. Null sources and languages are
    groups of their own; a null text is a document without tokens.
    """
    counted = changes.select("source", "lang", "sign", F.explode(F.create_map(*[
        part for name, count in counters.items() for part in (F.lit(name), count(F.col("text")))]))
        .alias("tokenizer", "_tokens"))
    return counted.groupBy(*KEY).agg(F.sum("sign").cast("bigint").alias("documents"),
                                     F.sum(F.col("sign") * F.col("_tokens")).alias("tokens"))


def _committed(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder that counts for each committed batch: its first complete attempt by name."""
    fs, root = versioned._fs(spark, table)
    found: dict[str, str] = {}
    if fs.exists(root):
        done = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            root, "batch=*/attempt=*/_SUCCESS"))
        for path in sorted(str(s.getPath().getParent()) for s in done):
            found.setdefault(path.split("/")[-2], path)
    return found


def commit(changes: DataFrame, table: str, batch: int,
           counters: dict[str, Callable[[Column], Column]]) -> bool:
    """Commit a batch of changes once; returns whether it was new.

    An interrupted attempt is never read, and a repeated one does not count twice.
    """
    if f"batch={batch}" in _committed(changes.sparkSession, table):
        return False
    signed_totals(changes, counters).coalesce(1).write.parquet(
        f"{table}/batch={batch}/attempt={uuid.uuid4().hex}")
    return True


def totals(spark: SparkSession, table: str) -> DataFrame:
    """Documents and tokens of all committed batches; groups without documents are left out."""
    paths = list(_committed(spark, table).values())
    rows = spark.read.schema(SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SCHEMA)
    return (rows.groupBy(*KEY).agg(F.sum("documents").alias("documents"),
                                   F.sum("tokens").alias("tokens")).where("documents != 0"))
