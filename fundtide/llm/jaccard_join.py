"""Finds all document pairs with similar word shingle sets, and their connected components.

The metric-space join in `metric_join` finds the similar pairs (links). Unrelated texts are all at
a distance of about 1 from every pivot, so the triangle inequality cannot prune them. Instead of
starting with the whole corpus in one region, the join therefore starts from partitions
(neighbourhoods) that provably have no links between them. Both approaches find every link.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundtide.frames import aggregate, with_sql_columns
from fundtide.joins import broadcast_if_small, lookup, materialize_with_size
from fundtide.llm.blocks import TextBlocks, to_binary, lookup_corpus_counts
from fundtide.llm.corpus import include_by_id, select_texts, exclude_by_id
from fundtide.llm.metric_join import MAX_REGION_LOAD, join_regions
from fundtide.llm.shingles import ShingleSimilarity
from fundtide.llm.texts import splitmix64, sizes_to_offsets, segment_sums
from fundtide.operators.graphs import connected_components
from fundtide.storage import Materializer, scratch, stage

NEAR_DUPLICATE_SIMILARITY = ShingleSimilarity(words=5, percent=80)

# A shingle set is identified by its size and two independent 64-bit checksums.
_SET_KEY_COLUMNS = ["n_shingles", "sum_1", "sum_2"]
_SET_SUMMARY_SCHEMA = (
    "doc_id BIGINT, n_shingles BIGINT, sum_1 BIGINT, sum_2 BIGINT, may_link BOOLEAN, "
    "keys ARRAY<BIGINT>, shingles BINARY"
)


def _compute_signature_keys(
    similarity: ShingleSimilarity, block: pa.RecordBatch
) -> tuple[np.ndarray, None]:
    return similarity.signatures(*similarity.sets(block["text"])).keys, None


def _summarise_sets(
    similarity: ShingleSimilarity,
    from_neighbourhoods: bool,
    block: pa.RecordBatch,
    tally: pa.Table,
) -> pa.Table:
    """Return each document's set key and whether it is a join candidate (`may_link`).

    `shingles` and the blocking `keys` are only populated for the first occurrence of each
    candidate set in the block.
    """
    shingles, offsets = similarity.sets(block["text"])
    sizes = np.diff(offsets)
    checksum_1 = segment_sums(shingles, offsets)
    checksum_2 = segment_sums(splitmix64(shingles), offsets)
    if from_neighbourhoods:
        signatures = similarity.signatures(shingles, offsets)
        doc_indices, keys = signatures.rarest_shared(
            lookup_corpus_counts(signatures.keys, tally)
        )
    else:
        doc_indices = np.flatnonzero(sizes)
        keys = np.zeros(np.count_nonzero(sizes), np.uint64)
    key_counts = np.bincount(doc_indices, minlength=len(block))
    _, first_indices = np.unique(checksum_1, return_index=True)
    is_representative = np.isin(np.arange(len(block)), first_indices) & (key_counts > 0)
    keys = keys[is_representative[doc_indices]]
    shingles = shingles[np.repeat(is_representative, sizes)]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "sum_1": checksum_1.view(np.int64),
            "sum_2": checksum_2.view(np.int64),
            "may_link": key_counts > 0,
            "keys": pa.ListArray.from_arrays(
                sizes_to_offsets(key_counts * is_representative), keys.view(np.int64)
            ),
            "shingles": to_binary(
                shingles, sizes_to_offsets(sizes * is_representative)
            ),
        }
    )


def _assign_regions(nodes: DataFrame) -> DataFrame:
    """Assign a `region` to each `node` that shares a key. Linked nodes get the same region."""
    node_keys = nodes.selectExpr("node AS source", "explode(keys) AS key")
    # Connect each node to the smallest node with the same key, so it needs only one edge per key.
    min_nodes = aggregate(node_keys, ["key"], target="min(source)", pickers="count(*)")
    edges = node_keys.join(
        lookup(min_nodes.filter("pickers > 1").drop("pickers")), "key"
    )
    return connected_components(edges.drop("key").distinct()).toDF("node", "region")


def _cluster_sets(
    summaries: DataFrame,
    similarity: ShingleSimilarity,
    region_load: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the component's `smallest_id` and `linked` row count for each distinct candidate set."""
    sets = aggregate(
        summaries.filter("may_link"),
        _SET_KEY_COLUMNS,
        node="min(node) FILTER (WHERE size(keys) > 0)",
        first_id="min(doc_id)",
        copies="count(doc_id)",
    )
    sets, size = materialize_with_size(sets.filter("copies > 0"))
    nodes = summaries.filter("may_link").join(
        broadcast_if_small(sets.select("node", "copies"), size), "node"
    )
    members = nodes.join(lookup(_assign_regions(nodes)), "node")
    members = members.select("region", "node", "copies", "shingles")
    links = join_regions(members, similarity.percent, materialize, region_load)

    edges = links.filter("node != root").selectExpr("node AS source", "root AS target")
    link_counts = aggregate(links, ["node"], linked="sum(linked)")
    sets = sets.join(link_counts, "node", "left").join(
        connected_components(edges), "node", "left"
    )
    sets = materialize(with_sql_columns(sets, component="coalesce(component, node)"))
    component_ids = aggregate(sets, ["component"], smallest_id="min(first_id)")
    labelled_sets = sets.join(lookup(component_ids), "component")
    return labelled_sets.selectExpr(
        *_SET_KEY_COLUMNS, "smallest_id", "coalesce(linked, copies) AS linked"
    )


def jaccard_join(
    docs: DataFrame,
    similarity: ShingleSimilarity = NEAR_DUPLICATE_SIMILARITY,
    region_load: int = MAX_REGION_LOAD,
    from_neighbourhoods: bool = True,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and similar row count (`n_links`).

    Texts are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    hash. `component_id` is the smallest id in the connected component. Null texts and texts
    without words never match, even when identical. Duplicate rows match each other. Rows with a
    null id are excluded from the join and get a null component.

    Identical sets are deduplicated before the join. `region_load` limits the work per task.
    Neither it nor `from_neighbourhoods` affects the result. If `from_neighbourhoods` is false, the
    join starts from a single region, which is only suitable for a corpus that is small or consists
    of a few clusters of similar texts.
    """
    with scratch(docs.sparkSession) as materialize:
        with scratch(docs.sparkSession) as materialize_blocks:
            blocks = TextBlocks(select_texts(docs), materialize_blocks)
            key_counts = blocks.tally(partial(_compute_signature_keys, similarity))
            summarise = partial(_summarise_sets, similarity, from_neighbourhoods)
            summaries = blocks.apply(summarise, key_counts, _SET_SUMMARY_SCHEMA)
            summaries = materialize(
                with_sql_columns(summaries, node="monotonically_increasing_id()")
            )
        sets = lookup(_cluster_sets(summaries, similarity, region_load, materialize))
        return stage(
            summaries.join(sets, _SET_KEY_COLUMNS, "left").selectExpr(
                "doc_id",
                "n_shingles",
                "nvl2(doc_id, coalesce(smallest_id, doc_id), NULL) AS component_id",
                "nvl2(doc_id, coalesce(linked - 1, 0), 0) AS n_links",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each group of near duplicates.

    Rows with no words or a null id are always kept. Rows that share an id are kept if any of them
    is, and are deduplicated by text.
    """
    dedup_flags = aggregate(
        jaccard_join(docs, similarity).filter("doc_id IS NOT NULL"),
        ["doc_id"],
        stays="bool_or(component_id = doc_id)",
        is_repeated="count_if(n_links > 0) > 1",
    )
    shared_id_docs = include_by_id(
        docs, dedup_flags.filter("stays AND is_repeated")
    ).dropDuplicates(["doc_id", "text"])
    return exclude_by_id(docs, dedup_flags.filter("NOT stays OR is_repeated")).union(
        shared_id_docs
    )
