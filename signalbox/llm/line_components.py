"""Build connected components of near-duplicate lines from LSH candidate buckets.

Each line is compared with the leader (lowest ``line_id``) of each of its buckets by exact Jaccard
similarity, and a distributed union-find merges the resulting edges. Only buckets that still span
multiple components are searched exhaustively. This gives the same components as comparing all pairs
in each bucket, but takes linear time on a group of near duplicates and never materializes all of a
bucket's pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)

from signalbox.llm.arrays import (
    lengths_to_offsets,
    bytes_to_arrow,
    flatten_bytes,
    run_offsets,
)
from signalbox.llm.minhash import CHARS_PER_BATCH, LineSimilarity
from signalbox.llm.shingles import ShingleSets, paired_jaccard
from signalbox.llm.tasks import checkpoint_and_count, iter_slices
from signalbox.llm.union_find import (
    EDGE_SCHEMA,
    find_components,
    relabel,
    spanning_edges,
)
from signalbox.operators.relational import lookup_join

BLOCK_CHARS = 100_000


def label_components(
    texts: DataFrame,
    bucket_members: DataFrame,
    similarity: LineSimilarity,
    block_chars: int,
) -> DataFrame:
    """Replace ``line`` with its ``component`` label. Requires ``line_id`` and ``chars`` columns."""
    leaders = bucket_members.groupBy("bucket").agg(F.min("line_id").alias("leader_id"))
    joined_df = lookup_join(bucket_members, leaders, "bucket")
    non_leaders, _ = checkpoint_and_count(
        joined_df.filter(col("line_id") != col("leader_id"))
    )

    lines = texts.select("line_id", "line")
    pairs = lookup_join(
        non_leaders.select("line_id", "leader_id").distinct(), lines, "line_id"
    )
    pairs = lookup_join(pairs, lines.toDF("leader_id", "leader"), "leader_id")
    edges = pairs.mapInArrow(partial(_link_pairs, similarity=similarity), EDGE_SCHEMA)
    initial_labels = texts.drop("line").withColumn("component", col("line_id"))
    labels, _ = checkpoint_and_count(relabel(initial_labels, find_components(edges)))

    find_edges = partial(_link_blocks, similarity=similarity)
    blocks = _build_candidate_blocks(non_leaders, labels, lines, block_chars)
    return relabel(labels, find_components(blocks.mapInArrow(find_edges, EDGE_SCHEMA)))


def _build_candidate_blocks(
    non_leaders: DataFrame, labels: DataFrame, texts: DataFrame, block_chars: int
) -> DataFrame:
    """Build blocks of probe and target lines that cover all remaining candidate pairs.

    These pairs share a bucket but belong to different components, so at least one line of each is
    a probe: a line outside the bucket's largest component. Both sides are split into blocks of
    about ``block_chars`` characters to bound memory and spread large buckets across tasks.
    """
    component_stats = lookup_join(non_leaders, labels, "line_id").groupBy(
        "bucket", "component"
    )
    component_stats = component_stats.agg(
        count("*").alias("lines"),
        F.sum("chars").alias("chars"),
        bit_xor("line_id").alias("members"),
    )
    largest = F.max(struct("lines", "chars", "component"))

    def count_blocks(n_lines: Column, n_chars: Column) -> Column:
        return least(n_lines, ceil(n_chars / block_chars))

    n_lines, n_chars = F.sum("lines"), F.sum("chars")
    buckets = component_stats.groupBy("bucket").agg(
        bit_xor("members").alias("members"),
        largest["component"].alias("largest"),
        count_blocks(n_lines - largest["lines"], n_chars - largest["chars"]).alias(
            "probe_blocks"
        ),
        count_blocks(n_lines, n_chars).alias("target_blocks"),
    )
    # The same lines often collide in several bands, so deduplicate buckets by membership.
    unresolved_buckets, _ = checkpoint_and_count(
        buckets.filter(col("probe_blocks") > 0).dropDuplicates(["members"])
    )
    candidates = lookup_join(
        lookup_join(non_leaders, unresolved_buckets, "bucket"),
        labels.join(texts, "line_id"),
        "line_id",
    )

    def replicate(side: str, other_side: str) -> Column:
        def build_assignment(block: Column) -> Column:
            block_ids = {side: pmod("line_id", f"{side}_blocks"), other_side: block}
            return struct(
                block_ids["probe"].alias("probe_block"),
                block_ids["target"].alias("target_block"),
                lit(side == "probe").alias("is_probe"),
            )

        return transform(
            sequence(lit(0), col(f"{other_side}_blocks") - 1), build_assignment
        )

    probe_assignments = when(
        col("component") != col("largest"), replicate("probe", "target")
    )
    assignments = concat(
        replicate("target", "probe"), coalesce(probe_assignments, array())
    )
    entry = struct("component", "line")
    is_probe = col("is_probe")
    return (
        candidates.select("bucket", "component", "line", inline(assignments))
        .groupBy("bucket", "probe_block", "target_block")
        .agg(
            collect_list(when(is_probe, entry)).alias("probes"),
            collect_list(when(~is_probe, entry)).alias("targets"),
        )
        .filter((size("probes") > 0) & (size("targets") > 0))
        .select(
            size("probes").alias("probes"),
            concat("probes.component", "targets.component").alias("components"),
            concat("probes.line", "targets.line").alias("lines"),
        )
    )


def _link_pairs(
    batches: Iterable[pa.RecordBatch], similarity: LineSimilarity
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges for the ``line``/``leader`` pairs that meet the similarity threshold."""
    for batch in batches:
        end_offsets = (
            flatten_bytes(batch["line"])[1] + flatten_bytes(batch["leader"])[1]
        )[1:]
        scores = []
        for start, end in pairwise(
            run_offsets(end_offsets // CHARS_PER_BATCH).tolist()
        ):
            columns = (
                batch[name][start:end].to_pylist() for name in ("line", "leader")
            )
            lines = list(chain.from_iterable(zip(*columns, strict=True)))
            scores.append(paired_jaccard(lines, similarity.shingle_chars))
        matches = batch.filter(np.concatenate(scores) >= similarity.threshold)
        yield spanning_edges(
            matches["line_id"].to_numpy(), matches["leader_id"].to_numpy()
        )


def _link_blocks(
    batches: Iterable[pa.RecordBatch], similarity: LineSimilarity
) -> Iterator[pa.RecordBatch]:
    """Compare each block's first ``probes`` lines with the rest and yield edges for the matches."""
    for batch in batches:
        data, line_offsets = flatten_bytes(batch["lines"].flatten())
        block_offsets = line_offsets[lengths_to_offsets(batch["lines"].value_lengths())]
        chunks = iter_slices(
            bytes_to_arrow(data, block_offsets, pa.binary()), CHARS_PER_BATCH
        )
        yield pa.concat_batches(
            [_find_block_edges(batch[chunk], similarity) for chunk in chunks]
        )


def _find_block_edges(
    blocks: pa.RecordBatch, similarity: LineSimilarity
) -> pa.RecordBatch:
    shingles = ShingleSets(
        blocks["lines"].flatten().to_pylist(), similarity.shingle_chars
    )
    offsets = lengths_to_offsets(blocks["lines"].value_lengths()).tolist()
    probes, matches = [], []
    for (start, end), n_probes in zip(
        pairwise(offsets), blocks["probes"].to_pylist(), strict=True
    ):
        targets = slice(start + n_probes, end)
        for probe in range(start, targets.start):
            (match_indices,) = (
                shingles.jaccard(probe, targets) >= similarity.threshold
            ).nonzero()
            probes += [probe] * len(match_indices)
            matches.append(match_indices + targets.start)
    labels = blocks["components"].flatten().to_numpy()
    return spanning_edges(labels[probes], labels[np.concatenate(matches)])
