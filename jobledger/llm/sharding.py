"""Partition documents into equal-sized shards that co-locate linked documents.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
Linked documents start in balanced shards. Each pass proposes moving a document to the shard with
most of its neighbors, and quotas limit how many moves are applied, highest gain first. Unlinked
documents are assigned last and fill each shard to its exact size. Uses only built-in Spark
functions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.llm.frames import StepMaterializer, select_id_and_text, deduplicate_by_id
from jobledger.llm.prefix_sums import with_prefix_sum
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.joins import lookup
from jobledger.operators.ordering import with_global_row_number

# Unconstrained passes that detect the communities used for the initial assignment.
_LABEL_PROPAGATION_PASSES = 3

# Free slots are grouped into buckets of this size, so that the range join becomes an equi-join.
_RUN_LENGTH = 1024

_CUT_SIZE_SQL = "coalesce(sum(cut), 0)"


def link_identical_texts(docs: DataFrame) -> DataFrame:
    """Link each duplicate document to the smallest id with the same text. Null texts are skipped."""
    texts = deduplicate_by_id(select_id_and_text(docs)).filter("text IS NOT NULL")
    with StepMaterializer(docs.sparkSession) as materializer:
        digests = materializer.keep(
            texts.selectExpr("doc_id", "unhex(left(sha2(text, 256), 32)) AS digest")
        )
        links = lookup(
            digests, aggregate_by(digests, ["digest"], first="min(doc_id)"), ["digest"]
        )
        return StepMaterializer(docs.sparkSession).keep(
            links.filter("doc_id <> first").drop("digest")
        )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    max_passes: int = 20,
    min_gain: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a 0-based `shard` and a contiguous, randomly ordered 0-based `slot`.

    Shard sizes always differ by at most one row, so a group too large for any shard is split.
    `links` has two id columns, in either order; duplicates, self-loops, nulls and unknown ids are
    ignored. Propagation stops when no link is cut, after `max_passes`, or when a pass reduces the
    edge cut by no more than the fraction `min_gain` of all links. A pass that increases the cut is
    discarded.

    Only `doc_id` is read from `docs`. Null ids are dropped and the rest are deduplicated. Ties are
    broken by a hash of `seed` and the id, so the result is deterministic.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    with StepMaterializer(docs.sparkSession) as materializer:
        ids = materializer.write(
            docs.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
        )
        capacities = docs.sparkSession.range(num_shards, numPartitions=1).selectExpr(
            "int(id) AS shard",
            f"{ids.count // num_shards}L + int(id < {ids.count % num_shards}) AS room",
        )
        edges = materializer.write(_symmetrize_edges(links, ids.rows))
        communities = _detect_communities(edges.rows, seed, materializer)
        labels = _assign_initial_shards(
            communities, num_shards, ids.count // num_shards, seed, materializer
        )

        best = materializer.write(
            _propose_moves(edges.rows, labels, 0), cut=_CUT_SIZE_SQL
        )
        for iteration in range(1, max_passes + 1):
            if not best.metrics["cut"]:
                break
            labels = _apply_moves(best.rows, capacities, seed + iteration, materializer)
            proposals = materializer.write(
                _propose_moves(edges.rows, labels, iteration), cut=_CUT_SIZE_SQL
            )
            cut_reduction = best.metrics["cut"] - proposals.metrics["cut"]
            best = proposals if cut_reduction > 0 else best
            if cut_reduction <= min_gain * edges.count:
                break

        labels = best.rows.select("doc_id", "shard")
        unlinked = materializer.keep(ids.rows.join(labels, "doc_id", "anti"))
        assigned = materializer.keep(
            labels.union(
                _fill_free_slots(
                    unlinked, _remaining_capacity(labels, capacities), seed
                )
            )
        )
        slots = with_prefix_sum(assigned, ["shard"], F.lit(1), "slot", seed - 1)
        return StepMaterializer(docs.sparkSession).keep(slots)


def _symmetrize_edges(links: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each distinct edge between two known documents, once in each direction."""
    endpoints = links.toDF("a", "b").filter("a <> b")
    edges = endpoints.selectExpr(
        "bigint(least(a, b)) AS doc_id", "bigint(greatest(a, b)) AS neighbour"
    )
    edges = edges.join(ids, "doc_id", "semi").join(
        ids.toDF("neighbour"), "neighbour", "semi"
    )
    return edges.distinct().selectExpr(
        "stack(2, doc_id, neighbour, neighbour, doc_id) AS (doc_id, neighbour)"
    )


def _detect_communities(
    edges: DataFrame, seed: int, materializer: StepMaterializer
) -> DataFrame:
    """Assign each linked document a `community` using unconstrained label propagation."""
    edges_with_loops = edges.union(
        edges.selectExpr("doc_id", "doc_id AS neighbour").distinct()
    )
    votes = with_columns(edges_with_loops, community="neighbour")
    top_community_sql = (
        f"max(struct(count, xxhash64(community, {seed}), community)).community"
    )
    for _ in range(_LABEL_PROPAGATION_PASSES):
        vote_counts = votes.groupBy("doc_id", "community").count()
        communities = materializer.write(
            aggregate_by(vote_counts, ["doc_id"], community=top_community_sql)
        )
        votes = edges_with_loops.join(
            communities.rows.withColumnRenamed("doc_id", "neighbour"), "neighbour"
        )
    return communities.rows


def _assign_initial_shards(
    communities: DataFrame,
    num_shards: int,
    capacity: int,
    seed: int,
    materializer: StepMaterializer,
) -> DataFrame:
    """Sort linked documents by community and split them into even, contiguous ranges, one per shard.

    Random initialization often leaves a community stuck in a local optimum, split across two shards.
    A community larger than one range fills consecutive shards to `capacity`, because the documents
    that overflow its first shard may have no links that would bring them together in later passes.
    """
    sort_keys = [F.xxhash64("community", F.lit(seed - 1)), "community", "doc_id"]
    ordered, num_linked = with_global_row_number(communities, sort_keys, materializer)
    ordered = with_columns(ordered, place="position - 1")
    base_size, remainder = divmod(num_linked, num_shards)

    def build_shard_sql(index_col: str) -> str:
        return f"greatest({index_col} div {base_size + 1}, ({index_col} - {remainder}) div {max(base_size, 1)})"

    if base_size < capacity:
        extents = aggregate_by(
            ordered, ["community"], first="min(place)", size="count(1)"
        )
        oversized = with_columns(
            extents.filter(f"size > {base_size}"), home=build_shard_sql("first")
        ).selectExpr(
            "community", f"home * {base_size} + least(home, {remainder}) AS start"
        )
        chunk_start_sql = f"place - coalesce((place - start) % {capacity}, 0)"
        ordered = with_columns(
            lookup(ordered, oversized, ["community"]), place=chunk_start_sql
        )
    return ordered.selectExpr("doc_id", f"int({build_shard_sql('place')}) AS shard")


def _propose_moves(edges: DataFrame, labels: DataFrame, iteration: int) -> DataFrame:
    """Return each document's `shard`, `cut` edge count, best other shard (`wanted`) and its `gain`.

    Two neighbors that both moved would only swap shards. To avoid this oscillation, even passes
    consider only shards that hold a neighbor with a smaller id, and odd passes one with a larger id.
    """
    direction_sql = "neighbour < doc_id" if iteration % 2 == 0 else "neighbour > doc_id"
    votes = edges.join(labels.withColumnRenamed("doc_id", "neighbour"), "neighbour")
    votes = votes.selectExpr(
        "doc_id", "shard", "false AS own", f"{direction_sql} AS leads"
    )
    vote_counts = aggregate_by(
        votes.union(labels.selectExpr("doc_id", "shard", "true", "false")),
        ["doc_id", "shard"],
        votes="count_if(NOT own)",
        own="any(own)",
        leads="any(leads)",
    )
    proposals = aggregate_by(
        vote_counts,
        ["doc_id"],
        shard="max(if(own, shard, NULL))",
        kept="sum(if(own, votes, 0))",
        cut="sum(if(own, 0, votes))",
        best="max(if(leads AND NOT own, struct(votes, hash(doc_id, shard), shard), NULL))",
    )
    return with_columns(proposals, wanted="best.shard", gain="best.votes - kept").drop(
        "best", "kept"
    )


def _remaining_capacity(labels: DataFrame, capacities: DataFrame) -> DataFrame:
    occupied = labels.selectExpr("shard", "-1L AS room")
    return aggregate_by(capacities.union(occupied), ["shard"], room="sum(room)")


def _apply_moves(
    proposals: DataFrame,
    capacities: DataFrame,
    seed: int,
    materializer: StepMaterializer,
) -> DataFrame:
    """Apply as many proposed moves as shard capacities allow, and return the updated labels.

    Two full shards can still swap documents: opposite moves are paired, highest gain first, while
    the pair's combined gain is positive. A shard's remaining capacity is then allocated to its
    incoming flows, smallest first, so that one very large group cannot starve the others.
    """
    moves = with_columns(proposals.filter("wanted IS NOT NULL"), loss="-gain")
    pair_window = (
        "OVER (PARTITION BY least(shard, wanted), greatest(shard, wanted), turn)"
    )
    ranked = with_prefix_sum(
        moves, ["shard", "wanted"], F.lit(1), "turn", seed, ["loss"]
    )
    ranked = materializer.keep(
        with_columns(
            ranked, trades=f"count(1) {pair_window} = 2 AND sum(gain) {pair_window} > 0"
        )
    )
    flows = aggregate_by(
        ranked,
        ["shard", "wanted"],
        traded="count_if(trades)",
        asking="count_if(gain > 0 AND NOT trades)",
    )
    prior_demand_sql = (
        "sum(asking) OVER (PARTITION BY wanted ORDER BY asking, shard) - asking"
    )
    free_capacity = _remaining_capacity(proposals, capacities).withColumnRenamed(
        "shard", "wanted"
    )
    quotas = flows.join(free_capacity, "wanted").selectExpr(
        "shard",
        "wanted",
        f"traded + least(asking, greatest(0, room - ({prior_demand_sql}))) AS quota",
    )
    updated_labels = lookup(ranked, quotas, ["shard", "wanted"]).selectExpr(
        "doc_id", "if(turn < quota, wanted, shard) AS shard"
    )
    return (
        proposals.filter("wanted IS NULL")
        .select("doc_id", "shard")
        .union(updated_labels)
    )


def _fill_free_slots(
    unlinked: DataFrame, free_capacity: DataFrame, seed: int
) -> DataFrame:
    """Assign unlinked documents to free slots in random order, filling one shard at a time.

    The unpartitioned window is safe because its input has only one row per shard.
    """
    slot_ranges = with_columns(
        free_capacity.filter("room > 0"), end="sum(room) OVER (ORDER BY shard)"
    )
    buckets = with_columns(
        slot_ranges,
        run=f"explode(sequence((end - room) div {_RUN_LENGTH}, (end - 1) div {_RUN_LENGTH}))",
    )
    numbered = with_prefix_sum(unlinked, [], F.lit(1), "place", seed)
    candidates = with_columns(numbered, run=f"place div {_RUN_LENGTH}").join(
        buckets, "run"
    )
    return candidates.filter("place >= end - room AND place < end").select(
        "doc_id", "shard"
    )
