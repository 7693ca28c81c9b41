"""License text detection by n-gram diagonal voting, in pure Spark SQL.

Document word n-grams are joined to template n-grams on their hash. A match at word ``i`` of a text
and word ``j`` of a template votes for the diagonal ``i - j``. An exact copy puts all its votes on
one diagonal, while insertions and deletions shift some to nearby diagonals, so those are merged.
Candidate spans with enough votes are then verified by their edit distance from the template.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.columns import bind_once, unique_column_name, text_or_empty
from millwright.llm.license_templates import TEMPLATES, LicenseTemplate
from millwright.operators.joining import broadcast_if_small
from millwright.session import materialize

# Words consist of ASCII letters, digits and any non-ASCII characters. Separators are listed
# individually, since Java regexes use a lookup table for those but test ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_GAP = f"[{_SEPARATORS}]+"
# Unlike the join, the regex prefilter slows down with more phrases, so skip it above this limit.
_MOST_CLUES = 128


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of verified spans sorted by start position.

    A span has ``first_word`` (0-based), ``end_word`` (exclusive), ``template``, ``label`` and
    ``similarity``. Matching ignores punctuation and ASCII case. Exact-match templates are reported
    at every occurrence, including overlapping ones. Fuzzy templates allow edits to a fraction
    ``1 - min_similarity`` of their words and the same fraction of their characters.

    Null, empty and separator-only texts have no words and no spans. Only ``text`` is read, so
    identical texts get identical spans. Empty input returns no rows. Votes are counted eagerly.
    """
    if not templates or not all(
        re.search(_WORD, template.text) for template in templates
    ):
        raise ValueError("Give at least one template, and no template without words.")
    key_col = unique_column_name(docs, "text_key")
    spans_col = unique_column_name(docs, "spans")
    texts = docs.select(
        F.xxhash64(text_or_empty()).alias("text_key"), text_or_empty().alias("text")
    )
    candidates = _merge_diagonals(_collect_votes(texts, templates, gram_words))
    candidates = materialize(
        candidates.groupBy("text_key")
        .agg(F.collect_set("span"))
        .toDF(key_col, spans_col)
    )
    span_count = candidates.agg(F.sum(F.size(spans_col))).first()[0] or 0

    def build_result(words: Column) -> Column:
        verified = _verify_spans(
            F.coalesce(F.col(spans_col), F.array()), words, templates
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"), verified.alias("licenses")
        )

    docs = docs.withColumn(key_col, F.xxhash64(text_or_empty()))
    docs = docs.join(broadcast_if_small(candidates, span_count), key_col, "left")
    docs = docs.withColumn(spans_col, bind_once(_words(text_or_empty()), build_result))
    output_columns = {name: F.col(spans_col)[name] for name in ("n_words", "licenses")}
    return docs.withColumns(output_columns).drop(key_col, spans_col)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _GAP), "")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tokenize_template(template: LicenseTemplate) -> list[str]:
    return re.findall(_WORD, template.text.encode().lower().decode())


def _max_edits(template: LicenseTemplate) -> int:
    """Return the maximum number of word edits allowed for the template."""
    word_count = len(_tokenize_template(template))
    return word_count - math.ceil(round(word_count * template.min_similarity, 9))


def _min_votes(template: LicenseTemplate, width: int) -> int:
    """Return the votes required for a match, given that an edit breaks up to ``width`` n-grams."""
    return max(
        len(_tokenize_template(template)) - width + 1 - _max_edits(template) * width, 1
    )


def _prefilter_phrases(template: LicenseTemplate, width: int) -> list[str]:
    """Return one- or two-word phrases such that any text with enough votes contains at least one.

    Each n-gram contributes one phrase. Those with the shortest (and so most common) words are
    dropped, as long as their n-grams alone cannot reach the required number of votes.
    """

    def word_lengths(phrase: Sequence[str]) -> list[int]:
        return [len(word) for word in phrase]

    words = _tokenize_template(template)
    ngrams = (words[start : start + width] for start in range(len(words) - width + 1))
    phrases = sorted(
        (max(pairwise(ngram), key=word_lengths, default=ngram) for ngram in ngrams),
        key=word_lengths,
    )
    return [" ".join(phrase) for phrase in phrases[_min_votes(template, width) - 1 :]]


def _may_match(
    text: Column, templates: Sequence[LicenseTemplate], widths: Sequence[int]
) -> Column:
    """Build a prefilter that rejects only texts unable to get enough votes, to skip tokenizing."""
    phrases = sorted(set().union(*map(_prefilter_phrases, templates, widths)))
    if len(phrases) > _MOST_CLUES:
        return F.lit(True)
    patterns = (
        f"{first_char}(?:{'|'.join(phrase[1:].replace(' ', _GAP) for phrase in group)})"
        for first_char, group in groupby(phrases, lambda phrase: phrase[0])
    )
    return F.concat(F.lit(" "), text).rlike(
        f"(?i)[{_SEPARATORS}](?:{'|'.join(patterns)})"
    )


def _ngram_hash(width: int) -> Column:
    """Hash ``width`` elements of ``words`` starting at ``position``; null if out of bounds."""
    words = [F.get("words", F.col("position") + offset) for offset in range(width)]
    return F.when(F.col("position") + width <= F.size("words"), F.xxhash64(*words))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], widths: Sequence[int]
) -> DataFrame:
    """Return one row per template n-gram, with the template's voting parameters."""
    rows = []
    for template_index, (template, width) in enumerate(zip(templates, widths)):
        words = _tokenize_template(template)
        fields = {
            "template": F.lit(template_index),
            "words": F.split(F.lit(" ".join(words)), " "),
            "size": F.lit(len(words)),
            "width": F.lit(width),
            "reach": F.lit(_max_edits(template)),
            "needed": F.lit(_min_votes(template, width)),
        }
        rows.append(F.struct(*(value.alias(name) for name, value in fields.items())))
    template_df = spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
    template_df = template_df.withColumn(
        "position", F.explode(F.expr("sequence(0, size - width)"))
    )
    ngram_hash = F.coalesce(
        *(F.when(F.col("width") == width, _ngram_hash(width)) for width in set(widths))
    )
    return template_df.select(
        ngram_hash.alias("gram"),
        "template",
        F.col("position").alias("place"),
        "size",
        "reach",
        "needed",
    )


def _collect_votes(
    texts: DataFrame, templates: Sequence[LicenseTemplate], gram_words: int
) -> DataFrame:
    """Collect the matched template positions (``places``) per text, template and diagonal."""
    widths = [
        min(gram_words, len(_tokenize_template(template))) for template in templates
    ]
    ngrams = (
        texts.where(_may_match(F.col("text"), templates, widths))
        .select("text_key", _words(_ascii_lower(F.col("text"))).alias("words"))
        # posexplode_outer stops Spark from splitting each text twice more to check for emptiness.
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .select(
            "text_key",
            "position",
            F.explode(F.array(*map(_ngram_hash, set(widths)))).alias("gram"),
        )
    )
    matches = ngrams.join(
        F.broadcast(_build_template_ngrams(texts.sparkSession, templates, widths)),
        "gram",
    )
    diagonal = (F.col("position") - F.col("place")).alias("diagonal")
    return matches.groupBy(
        "text_key", "template", "size", "reach", "needed", diagonal
    ).agg(F.collect_set("place").alias("places"))


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Return a span for each diagonal that is a local maximum with enough votes in its window."""
    centre = F.explode(F.expr("sequence(diagonal - reach, diagonal + reach)"))
    merged = (
        votes.withColumn("centre", centre)
        .groupBy("text_key", "template", "size", "needed", "centre")
        .agg(
            F.expr("size(array_distinct(flatten(collect_list(places)))) AS votes"),
            F.expr("max_by(diagonal, (size(places), -diagonal)) AS leader"),
            F.expr("min_by(diagonal, (array_min(places), -diagonal)) AS opening"),
            F.expr("max_by(diagonal, (array_max(places), -diagonal)) AS closing"),
        )
    )
    return merged.where("leader = centre AND votes >= needed").selectExpr(
        "text_key",
        "struct(greatest(opening, 0) AS first_word, closing + size AS end_word, template) AS span",
    )


def _verify_spans(
    spans: Column, words: Column, templates: Sequence[LicenseTemplate]
) -> Column:
    def lookup_by_template(span: Column, values: list) -> Column:
        return F.get(F.lit(values), span["template"])

    def verify_span(span: Column) -> Column:
        start = span["first_word"]
        end = F.least(span["end_word"], F.size(words))
        span_words = F.slice(words, start + 1, F.greatest(end - start, F.lit(0)))
        template_text = lookup_by_template(
            span, [" ".join(_tokenize_template(template)) for template in templates]
        )
        edit_distance = F.levenshtein(
            _ascii_lower(F.array_join(span_words, " ")), template_text
        )

        def build_match(similarity: Column) -> Column:
            match = F.struct(
                start.cast("bigint").alias("first_word"),
                end.cast("bigint").alias("end_word"),
                lookup_by_template(
                    span, [template.name for template in templates]
                ).alias("template"),
                lookup_by_template(
                    span, [template.label for template in templates]
                ).alias("label"),
                similarity.alias("similarity"),
            )
            min_similarity = lookup_by_template(
                span, [float(template.min_similarity) for template in templates]
            )
            return F.when(similarity >= min_similarity, match)

        return bind_once(
            (F.length(template_text) - edit_distance) / F.length(template_text),
            build_match,
        )

    verified = F.filter(
        F.transform(spans, verify_span), lambda match: match.isNotNull()
    )
    return F.sort_array(verified)
