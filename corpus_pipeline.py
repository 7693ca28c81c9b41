"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns and pass
extra columns through unchanged. Null text is treated as empty but stays null in the output, and
every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.decontamination import find_contamination
from millwright.llm.jaccard import drop_near_duplicates
from millwright.llm.jobs import SENTENCEPIECE_FILE, fit_quality_model
from millwright.llm.quality import score_quality
from millwright.llm.secrets import redact, scan_secrets
from millwright.llm.tokenizer import resolve_vocabulary_path
from millwright.llm.unigram import UnigramModel, encode_pieces
from millwright.sources.tables import TableFolder


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in a ``row`` struct to avoid column name collisions."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Duplicate rows get the same result."""
    scored_df = score_quality(_wrap_rows(docs), fit_quality_model(docs, sf_dir))
    return scored_df.where("predicted = 1").select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per group of exact or near duplicates, including identical rows."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text contains a benchmark item, regardless of their other columns."""
    flagged_df = find_contamination(
        _wrap_rows(docs), TableFolder(spark, sf_dir).read("benchmark")
    )
    return flagged_df.where("NOT contaminated").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. Other rows are unchanged."""
    redacted_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    scanned_df = scan_secrets(_wrap_rows(docs))
    redacted_df = scanned_df.withColumn("text", redact(F.col("text"), F.col("secrets")))
    output_row = F.when(F.size("secrets") > 0, redacted_row).otherwise(F.col("row"))
    return redacted_df.select(output_row.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ids and token counts. Null or empty text produces no tokens."""
    return encode_pieces(
        docs, UnigramModel(resolve_vocabulary_path(SENTENCEPIECE_FILE))
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written to ``destination`` under the stage name and read back by the next
    stage. ``destination`` defaults to a new subdirectory of the session's shared directory.
    """
    output_tables = TableFolder(spark, destination)
    docs = TableFolder(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = output_tables.replace(name, stage(spark, docs, sf_dir))
    return docs
