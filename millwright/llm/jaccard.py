"""Exact Jaccard similarity self-join on word shingles, using a blocked sparse matrix product.

The incidence matrix has one row per distinct shingle set, so exact duplicates share a row.
Multiplying it by its transpose gives all intersection sizes, but only the blocks that can contain a
link (a pair that meets the similarity threshold) are computed:

1. Each set gets signatures based on size bounds, such that linked sets share at least one.
2. Sets that share a signature are assigned to the *neighbourhood* of their minimum digest. A set
   belongs to few neighbourhoods (most to none), and every link falls within one.
3. In an oversized neighbourhood, the sets close to its centre form a *clique*. Their sizes and
   overlap with the centre guarantee that they are linked, so they are never compared pairwise.
4. Each neighbourhood is split into blocks of bounded size, and each remaining block pair is
   multiplied independently. Pairs below the minimum overlap for their sizes are filtered out there.

Each block product emits link counts and a spanning forest rather than individual pairs. A large
cluster of near-duplicates takes linear time. Its less similar members are each compared with the
entire cluster, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.batches import (
    build_struct_list_array,
    split_batches_by_text_size,
    with_columns_from_text,
)
from millwright.llm.cliques import build_clique_edges, find_cliques
from millwright.llm.columns import select_id_and_text, unique_column_name, text_or_empty
from millwright.llm.components import connected_components, find_component_roots
from millwright.llm.postings import PACKED_SCHEMA, Postings, choose_bucket_count
from millwright.llm.ragged import RaggedArray
from millwright.llm.sharing import share
from millwright.llm.shingles import (
    CommonShingles,
    compute_set_digests,
    build_shingle_sets,
    compute_signatures,
)
from millwright.llm.sparse_product import overlap_counts
from millwright.operators.joining import broadcast_if_small
from millwright.session import materialize

# A shingle is common if it occurs in at least this many texts of a batch. The most frequent ones
# are broadcast. They only affect which signatures are generated, never which links are found.
_MIN_COMMON_SHINGLE_COUNT = 3
_MAX_COMMON_SHINGLES = 250_000


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for the Jaccard similarity self-join.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. Texts are tokenized on ASCII whitespace, with A-Z lowercased. Results
    are exact for any threshold above 0, but below about 0.7 the size bounds prune few candidates.
    A matrix block has about ``block_rows`` rows or ``block_shingles`` entries, whichever limit is
    reached first.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_rows: int = 1000
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold lies above 0 and up to 1."
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


def jaccard_components(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``component_id`` is the minimum id in the row's connected component. ``n_links`` is the number
    of other rows it is directly linked to, including exact duplicates. The join runs eagerly.

    A text shorter than the shingle size forms a single shingle. A null or blank text has no
    shingles and no links. Rows are compared by text only: duplicate rows are linked like any other
    identical texts, and sharing an id does not create a link. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input returns no rows.
    """
    return _assign_components(
        select_id_and_text(docs), settings, count_links=True
    ).select(
        "row.doc_id",
        "n_shingles",
        F.col("first_row.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Deduplicate by keeping one row with the minimum id per component, with all its columns.

    Rows with no words are never grouped and are all kept. See ``jaccard_components`` for details.
    """
    key_col = unique_column_name(docs, "row")
    linked_rows = _assign_components(
        select_id_and_text(docs), settings, count_links=False
    ).where("n_links > 0")
    is_first = F.col("row") == F.col("first_row")
    duplicate_keys = materialize(
        linked_rows.groupBy(F.col("row").alias(key_col), is_first.alias("is_first"))
        .count()
        .where("NOT is_first OR count > 1")
    )
    docs = docs.withColumn(key_col, _row_key())
    unique_docs = docs.join(
        broadcast_if_small(duplicate_keys.select(key_col)), key_col, "left_anti"
    )
    repeated_first_docs = docs.join(
        broadcast_if_small(duplicate_keys.where("is_first").select(key_col)),
        key_col,
        "semi",
    )
    return unique_docs.union(repeated_first_docs.dropDuplicates([key_col])).drop(
        key_col
    )


def _row_key() -> Column:
    """Build a row key that sorts by id, nulls last. Only duplicate rows share a key."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def _assign_components(
    docs: DataFrame, settings: JaccardSettings, count_links: bool
) -> DataFrame:
    """Return each ``row`` key with ``n_shingles``, ``n_links`` and its component's ``first_row``.

    If ``count_links`` is false, ``n_links`` only indicates whether the row has any links.
    """
    docs = docs.select(_row_key().alias("row"), "text")
    row_digests, common = _profile_shingle_sets(docs, settings)
    distinct_sets = materialize(
        row_digests.where("n_shingles > 0")
        .groupBy("digest", "digest_rest", "n_shingles")
        .agg(F.min("row").alias("row"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    shingle_count = row_digests.agg(F.sum("n_shingles")).first()[0] or 0
    signature_count = int(2 * shingle_count * (1 / settings.exact_threshold - 1))

    neighbourhoods = _group_neighbourhoods(
        _find_shared_signatures(docs, settings, common, signature_count)
    )
    candidates = materialize(distinct_sets.join(neighbourhoods, "digest"))
    candidates = _assign_cliques(docs, candidates, settings, count_links)
    edges = materialize(
        _compute_similarity_edges(docs, candidates, settings).union(
            build_clique_edges(candidates)
        )
    )
    roots = connected_components(edges.where("node != parent"))
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))

    sets_with_root = materialize(
        distinct_sets.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "digest_rest",
            "row",
            "coalesce(root, node) AS root",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
    )
    first_rows = materialize(
        sets_with_root.groupBy("root").agg(F.min("row").alias("first_row"))
    )
    set_components = sets_with_root.drop("row").join(first_rows, "root")
    return row_digests.join(
        set_components, ["digest", "digest_rest"], "left"
    ).selectExpr(
        "row",
        "n_shingles",
        "coalesce(first_row, row) AS first_row",
        "coalesce(n_links, 0) AS n_links",
    )


def _profile_shingle_sets(
    docs: DataFrame, settings: JaccardSettings
) -> tuple[DataFrame, CommonShingles]:
    """Compute each row's set digest and size, and the corpus's common shingles, in one pass."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            shingle_sets = build_shingle_sets(batch["text"], settings.shingle_words)
            digests, digest_rests = compute_set_digests(shingle_sets)
            distinct_sets = shingle_sets.take(np.unique(digests, return_index=True)[1])
            shingles, counts = np.unique(
                distinct_sets.values.view(np.int64), return_counts=True
            )
            shingles = shingles[counts >= _MIN_COMMON_SHINGLE_COUNT]
            counts = counts[counts >= _MIN_COMMON_SHINGLE_COUNT]
            rows = build_struct_list_array(
                [0, len(shingle_sets)],
                row=batch["row"],
                digest=digests,
                digest_rest=digest_rests,
                n_shingles=shingle_sets.lengths,
            )
            common = build_struct_list_array(
                [0, len(counts)], shingle=shingles, holders=counts
            )
            yield pa.record_batch({"rows": rows, "common": common})

    schema = f"""
        rows ARRAY<STRUCT<row: {docs.schema["row"].dataType.simpleString()},
                          digest: BIGINT, digest_rest: BIGINT, n_shingles: BIGINT>>,
        common ARRAY<STRUCT<shingle: BIGINT, holders: BIGINT>>"""
    profiles = materialize(docs.mapInArrow(profile_batches, schema))
    shingle_counts = (
        profiles.select(F.inline("common"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .orderBy(F.desc("holders"), "shingle")
        .limit(_MAX_COMMON_SHINGLES)
    )
    shingle_counts = materialize(shingle_counts).toArrow()
    hashes = shingle_counts["shingle"].to_numpy().view(np.uint64)
    log_counts = np.log2(shingle_counts["holders"].to_numpy()).astype(np.int64)
    order = np.argsort(hashes)
    return profiles.select(F.inline("rows")), CommonShingles(
        hashes[order], log_counts[order]
    )


def _find_shared_signatures(
    docs: DataFrame,
    settings: JaccardSettings,
    common: CommonShingles,
    expected_signatures: int,
) -> DataFrame:
    """Return (``signature``, ``digest``) rows for signatures shared by multiple distinct sets."""
    num_buckets = choose_bucket_count(docs.sparkSession, expected_signatures)
    common_broadcast = share(docs.sparkSession, common)

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            shingle_sets = build_shingle_sets(batch["text"], settings.shingle_words)
            digests, first_indices = np.unique(
                compute_set_digests(shingle_sets)[0], return_index=True
            )
            postings = compute_signatures(
                shingle_sets.take(first_indices),
                digests,
                settings.exact_threshold,
                common_broadcast.value,
            )
            # Truncate hashes to the bucket id plus 32 bits; a collision only adds a candidate.
            postings = Postings(postings.hashes % (num_buckets << 32), postings.owners)
            owner_index = postings.holders()
            yield Postings(owner_index.hashes, owner_index.lowest).pack_by_hash(
                "open", num_buckets
            )
            yield postings.where(owner_index.is_shared()).pack_by_owner(
                "shared", num_buckets
            )

    def filter_shared(key: tuple, bucket: pa.Table) -> pa.Table:
        unresolved = Postings.unpack(bucket, "open", np.uint32)
        hashes, owners = unresolved.where(unresolved.holders().is_shared())
        hashes, owners = Postings.concat(
            Postings(hashes.astype(np.uint64) | key[0].as_py() << 32, owners),
            Postings.unpack(bucket, "shared", np.uint64),
        )
        offsets = np.array([0, len(hashes)])
        columns = {"signature": hashes.view(np.int64), "digest": owners}
        return pa.table(
            {
                name: RaggedArray(values, offsets).to_lists()
                for name, values in columns.items()
            }
        )

    by_bucket = (
        docs.select("text").mapInArrow(emit_signatures, PACKED_SCHEMA).groupBy("bucket")
    )
    shared_signatures = by_bucket.applyInArrow(
        filter_shared, "signature ARRAY<BIGINT>, digest ARRAY<BIGINT>"
    )
    return materialize(shared_signatures).select(
        F.inline(F.arrays_zip("signature", "digest"))
    )


def _group_neighbourhoods(signatures: DataFrame) -> DataFrame:
    """Return the sorted ``neighbourhoods`` per ``digest``, each keyed by its minimum digest."""
    # Materialize first: Spark cannot split a skewed key when joining directly to an aggregate.
    min_digests = materialize(
        signatures.groupBy("signature").agg(F.min("digest").alias("lowest"))
    )
    by_digest = signatures.join(min_digests, "signature").groupBy("digest")
    return by_digest.agg(F.sort_array(F.collect_set("lowest")).alias("neighbourhoods"))


def _load(settings: JaccardSettings) -> Column:
    """Return an aggregate for the fractional number of blocks needed by a group of sets."""
    row_count = F.count("*")
    shingle_count = F.sum("n_shingles")
    return F.greatest(
        row_count / settings.block_rows, shingle_count / settings.block_shingles
    ).alias("load")


def _join_texts(
    docs: DataFrame, nodes: DataFrame, size: int | None = None
) -> DataFrame:
    """Join ``nodes`` to their texts on ``row``, returning one row per node."""
    return docs.join(broadcast_if_small(nodes, size), "row").dropDuplicates(["node"])


def _assign_cliques(
    docs: DataFrame, candidates: DataFrame, settings: JaccardSettings, pairwise: bool
) -> DataFrame:
    """Add each set's ``clique`` within its largest neighbourhood, or null if it has none."""
    memberships = candidates.withColumn("home", F.explode("neighbourhoods"))
    oversized = materialize(
        memberships.groupBy("home").agg(_load(settings)).where("load > 1")
    )
    if not (oversized_count := oversized.count()):
        return candidates.withColumn("clique", F.lit(None).cast("bigint"))
    largest_neighbourhoods = materialize(
        memberships.join(broadcast_if_small(oversized, oversized_count), "home")
        .groupBy("row", "node")
        .agg(F.max_by("home", F.struct("load", "home")).alias("home"))
    )

    def build_shingle_lists(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = build_shingle_sets(texts, settings.shingle_words)
        return [
            RaggedArray(
                shingle_sets.values.view(np.int64), shingle_sets.offsets
            ).to_lists()
        ]

    members = with_columns_from_text(
        _join_texts(docs, largest_neighbourhoods),
        "shingles ARRAY<BIGINT>",
        build_shingle_lists,
    )
    members = materialize(members.select("node", "home", "shingles"))
    cliques = find_cliques(members, settings.exact_threshold, pairwise)
    return materialize(candidates.join(cliques, "node", "left"))


def _plan_blocks(candidates: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Compute the block layout of each neighbourhood that exceeds one block.

    Its largest clique, ``main_clique``, is assigned the block range [``open_blocks``, ``blocks``).
    """
    return materialize(
        candidates.withColumn("neighbourhood", F.explode("neighbourhoods"))
        .groupBy("neighbourhood", "clique")
        .agg(_load(settings))
        .groupBy("neighbourhood")
        .agg(
            F.sum("load").alias("load"),
            F.expr(
                "max(struct(load, clique)) FILTER (WHERE clique IS NOT NULL) AS main"
            ),
        )
        .where("load > 1")
        .selectExpr(
            "neighbourhood",
            "main.clique AS main_clique",
            "ceil(load - zeroifnull(main.load)) AS open_blocks",
            "open_blocks + ceil(zeroifnull(main.load)) AS blocks",
        )
    )


def _compute_similarity_edges(
    docs: DataFrame, candidates: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return edges from ``node`` to a ``parent`` in its component, with partial ``n_links``."""
    membership_count = candidates.agg(F.sum(F.size("neighbourhoods"))).first()[0] or 0
    nodes = candidates.select("row", "node", "copies", "clique", "neighbourhoods")
    matrix = with_columns_from_text(
        _join_texts(docs, nodes, membership_count),
        "shingles BINARY",
        lambda texts: [build_shingle_sets(texts, settings.shingle_words).to_binary()],
    )
    block_assignments = (
        matrix.select(
            "*", F.posexplode("neighbourhoods").alias("earlier", "neighbourhood")
        )
        .join(
            broadcast_if_small(_plan_blocks(candidates, settings)),
            "neighbourhood",
            "left",
        )
        .fillna(1, ["open_blocks", "blocks"])
        .withColumn("partners", F.expr("IF(clique = main_clique, open_blocks, blocks)"))
        .where("partners > 0")
        .selectExpr(
            "node",
            "copies",
            "clique",
            "shingles",
            "neighbourhood",
            "slice(neighbourhoods, 1, earlier) AS earlier",
            """IF(clique = main_clique,
                  open_blocks + pmod(xxhash64(node), blocks - open_blocks),
                  pmod(xxhash64(node), open_blocks)) AS block""",
            "explode(sequence(0, partners - 1)) AS other",
        )
        .selectExpr(
            "* EXCEPT (other)",
            "least(block, other) AS i",
            "greatest(block, other) AS j",
        )
    )
    return block_assignments.groupBy("neighbourhood", "i", "j").applyInArrow(
        lambda rows: _link_blocks(rows, settings.exact_threshold),
        "node BIGINT, parent BIGINT, n_links BIGINT",
    )


def _link_blocks(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Find links by multiplying blocks ``i`` and ``j`` (possibly equal) of a neighbourhood."""
    nodes, copies, block, i, j = (
        rows[name].to_numpy() for name in ("node", "copies", "block", "i", "j")
    )
    shingle_sets = RaggedArray.of_bytes(rows["shingles"].to_pylist(), np.uint64)
    left = np.flatnonzero(block == i)
    right = np.flatnonzero(block == j)
    overlaps = overlap_counts(shingle_sets.take(left), shingle_sets.take(right)).astype(
        np.int64
    )
    union_sizes = (
        np.add.outer(shingle_sets.lengths[left], shingle_sets.lengths[right]) - overlaps
    )
    is_linked = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    if i[0] == j[0]:
        is_linked = np.triu(is_linked, 1)
    # Avoid double counting: links within a clique are counted with the clique, and all others only
    # in the first neighbourhood the two sets share.
    cliques = (
        rows["clique"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    is_linked &= np.not_equal.outer(cliques[left], cliques[right]) | (
        cliques[right] < 0
    )
    earlier_neighbourhoods = RaggedArray.of_lists(rows["earlier"].combine_chunks())
    is_linked &= (
        overlap_counts(
            earlier_neighbourhoods.take(left), earlier_neighbourhoods.take(right)
        )
        == 0
    )

    n_links = np.zeros(len(nodes), np.int64)
    n_links[left] += is_linked @ copies[right]
    n_links[right] += copies[left] @ is_linked
    left_indices, right_indices = np.nonzero(is_linked)
    parents = nodes[
        find_component_roots(left[left_indices], right[right_indices], len(nodes))
    ]
    return pa.table({"node": nodes, "parent": parents, "n_links": n_links}).filter(
        n_links > 0
    )
