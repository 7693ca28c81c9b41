"""Exact token counts from a histogram of document lengths.

The corpus is tokenized once and aggregated to one row per distinct length; a corpus of ``n`` tokens
has at most ``sqrt(2n) + 1`` distinct lengths. Suffix sums over these rows then give totals,
quantiles and the tokens retained under any context limit, without rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.batches import with_columns_from_text
from millwright.llm.sharing import share
from millwright.llm.tokenizer import Tokenizer
from millwright.session import materialize

# Suffix sums are computed within buckets of this many lengths, then across the bucket totals.
_LENGTH_BUCKET_SIZE = 1024


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``length`` column with each text's token count, which is 0 for null or empty texts."""
    broadcast_tokenizer = share(docs.sparkSession, tokenizer)
    return with_columns_from_text(
        docs,
        "length BIGINT",
        lambda texts: [broadcast_tokenizer.value.encode(texts).lengths],
    )


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per distinct ``length``. Tokenizes the corpus eagerly.

    ``n_docs``                              number of documents of exactly this length
    ``docs_at_least``, ``tokens_at_least``  document and token counts for this length or longer
    ``total_docs``, ``total_tokens``        document and token counts for the whole corpus
    ``quantile``                            fraction of documents of this length or shorter
    ``truncated_tokens``                    total tokens if texts are truncated to this length

    Duplicate rows are counted, and only ``text`` is read. Null and empty texts have length 0. An
    empty input returns no rows.
    """
    lengths = count_tokens(docs.select("text"), tokenizer)
    counts = materialize(lengths.groupBy("length").agg(F.count("*").alias("n_docs")))
    counts = counts.selectExpr(
        "*", "length * n_docs AS n_tokens", f"length DIV {_LENGTH_BUCKET_SIZE} AS band"
    )

    higher_buckets = Window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_buckets = higher_buckets.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = counts.groupBy("band").agg(
        F.sum("n_docs").alias("d"), F.sum("n_tokens").alias("t")
    )
    bucket_totals = bucket_totals.select(
        "band",
        F.zeroifnull(F.sum("d").over(higher_buckets)).alias("later_docs"),
        F.zeroifnull(F.sum("t").over(higher_buckets)).alias("later_tokens"),
        F.sum("d").over(all_buckets).alias("total_docs"),
        F.sum("t").over(all_buckets).alias("total_tokens"),
    )
    within_bucket = Window.partitionBy("band").orderBy(F.desc("length"))
    suffix_sums = counts.join(bucket_totals, "band").select(
        "length",
        "n_docs",
        (F.sum("n_docs").over(within_bucket) + F.col("later_docs")).alias(
            "docs_at_least"
        ),
        (F.sum("n_tokens").over(within_bucket) + F.col("later_tokens")).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )
    return suffix_sums.selectExpr(
        "*",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_at_least + length * docs_at_least AS truncated_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` per distinct ``context_limit``."""
    if min(limits, default=0) < 0:
        raise ValueError("A context limit cannot be negative.")
    context_limit = F.explode(F.lit(list(limits)).cast("array<bigint>"))
    exceeds_limit = F.col("length") > F.col("context_limit")
    over_limit_totals = (
        histogram.withColumn("context_limit", context_limit)
        .groupBy("context_limit", "total_tokens")
        .agg(
            F.max(F.when(exceeds_limit, F.col("docs_at_least")).otherwise(0)).alias(
                "docs_cut"
            ),
            F.max(F.when(exceeds_limit, F.col("tokens_at_least")).otherwise(0)).alias(
                "their_tokens"
            ),
        )
    )
    tokens_lost = F.col("their_tokens") - F.col("context_limit") * F.col("docs_cut")
    tokens_kept = F.col("total_tokens") - tokens_lost
    return over_limit_totals.select(
        "context_limit",
        "docs_cut",
        tokens_kept.alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def length_quantiles(histogram: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """Return the smallest ``length`` whose cumulative share of documents reaches each ``fraction``."""
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError("A fraction lies between 0 and 1.")
    decimal_fractions = F.lit([Decimal(str(fraction)) for fraction in fractions]).cast(
        "array<decimal(18,17)>"
    )
    return (
        histogram.withColumn("fraction", F.explode(decimal_fractions))
        .where("total_docs - docs_at_least + n_docs >= fraction * total_docs")
        .groupBy(F.col("fraction").cast("double").alias("fraction"))
        .agg(F.min("length").alias("length"))
    )
