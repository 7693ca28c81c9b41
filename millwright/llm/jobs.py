"""Jobs that run the operators on a folder of ``documents``, ``labels`` and ``benchmark`` tables.

Each job returns a report with large outputs replaced by digests, so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.boosted_trees import BoostedTrees
from millwright.llm.decontamination import find_contamination
from millwright.llm.fingerprints import fingerprint_documents
from millwright.llm.jaccard import JaccardSettings, jaccard_components
from millwright.llm.license_templates import KEY_PHRASES
from millwright.llm.licenses import scan_licenses
from millwright.llm.quality import score_quality, train_quality_model
from millwright.llm.repeats import remove_repeated_spans
from millwright.llm.secrets import GENERIC_RULES, scan_secrets
from millwright.llm.token_counts import length_histogram
from millwright.llm.token_files import read_token_files, write_token_files
from millwright.llm.tokenizer import Tokenizer, resolve_vocabulary_path
from millwright.llm.unigram import UnigramModel, encode_pieces
from millwright.session import new_output_folder
from millwright.sources.tables import TableFolder

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return TableFolder(spark, source).read("documents").select("doc_id", "text")


def _is_holdout() -> Column:
    """Return a predicate for the deterministic 25% of ids held out to evaluate the classifier."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_quality_model(docs: DataFrame, source: str) -> BoostedTrees:
    """Train a quality classifier on the ``labels`` table, excluding the holdout set."""
    labels = TableFolder(docs.sparkSession, source).read("labels")
    return train_quality_model(docs, labels.where(~_is_holdout()))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality and flag those in the holdout set."""
    docs = _read_documents(spark, source)
    scored = score_quality(docs, fit_quality_model(docs, source))
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """List the benchmark items found in each document, allowing edits to up to 20% of the words."""
    benchmark = TableFolder(spark, source).read("benchmark")
    contamination = find_contamination(_read_documents(spark, source), benchmark)
    return contamination.select("doc_id", "contaminated", "matches")


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute a MinHash fingerprint per document for estimating document similarity."""
    return fingerprint_documents(_read_documents(spark, source)).drop("text")


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the licenses that it names or quotes.

    The ``base`` columns, ``first_word`` and ``last_word`` cover key phrase matches only. ``score``
    is the highest span similarity, or 0 if there are no matches.
    """
    key_phrase_names = [template.name for template in KEY_PHRASES]
    key_phrase_spans = F.filter(
        "licenses", lambda span: span["template"].isin(key_phrase_names)
    )

    def format_labels(spans_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{spans_col}.label")), ",")

    return (
        scan_licenses(_read_documents(spark, source))
        .withColumn("base", key_phrase_spans)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("bigint").alias("n_base"),
            F.array_min("base.first_word").alias("first_word"),
            F.array_max("base.first_word").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("licenses").alias("labels"),
            F.coalesce(F.array_max("licenses.similarity"), F.lit(0.0)).alias("score"),
        )
    )


def sentencepiece_ids(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and check that they round-trip to its text."""
    model = UnigramModel(model_file or resolve_vocabulary_path(SENTENCEPIECE_FILE))
    return encode_pieces(_read_documents(spark, source), model).drop("text")


def token_file_export(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus to token files, then read them back and summarize each document."""
    output_dir = destination or new_output_folder(spark)
    tokenizer = Tokenizer(tokenizer_file or resolve_vocabulary_path(BYTE_BPE_FILE))
    write_token_files(_read_documents(spark, source), output_dir, tokenizer, end_id)
    exported = read_token_files(spark, output_dir)
    return exported.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(
    spark: SparkSession, source: str, min_words: int = 50
) -> DataFrame:
    """Summarize each document after removing passages that appear in earlier documents."""
    deduplicated = remove_repeated_spans(_read_documents(spark, source), min_words)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest, "repeats")


def secret_report(
    spark: SparkSession, source: str, ledger: str | None = None
) -> DataFrame:
    """Locate the secrets in each document. Pass a ``ledger`` folder to scan incrementally.

    The counts and ``base_sha256`` cover only the generic rules; ``spans`` covers all rules.
    """
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(_read_documents(spark, source), ledger).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    settings = JaccardSettings(shingle_words=3, threshold=0.9)
    return jaccard_components(_read_documents(spark, source), settings)


def token_lengths(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count documents and tokens by length, with the total retained at each length limit."""
    tokenizer = Tokenizer(tokenizer_file or resolve_vocabulary_path(BYTE_BPE_FILE))
    return length_histogram(_read_documents(spark, source), tokenizer)
