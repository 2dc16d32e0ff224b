"""Balanced sharding that co-locates linked documents, using balanced label propagation.

Based on Ugander and Backstrom (2013). Linked documents start in random shards. Each iteration
proposes moving a document to the shard that holds most of its neighbours, and applies the moves
with the highest gain, subject to quotas that keep every shard under its capacity. Documents without
links then fill the remaining capacity. Only built-in DataFrame functions are used.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    octet_length,
    pmod,
    row_number,
    sha2,
    split,
    struct,
    trim,
    unhex,
    when,
    xxhash64,
)

from deskflow.llm.prefix_sums import bucket_count, with_running_total
from deskflow.llm.sampling import hash_uniform
from deskflow.llm.workspace import Store, materialize, workspace

# Bytes that each record takes in a shard in addition to its text.
RECORD_OVERHEAD = 16
# Propagation stops once two iterations reduce the edge cut by less than this fraction in total.
_MIN_PROGRESS = 0.02
# A stride of this fraction of a cyclic range spreads consecutive positions most evenly.
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


def record_size(text: Column | str) -> Column:
    """Return the size of a document in its shard, in bytes."""
    return coalesce(octet_length(text), lit(0)).cast("long") + RECORD_OVERHEAD


def equal_text_links(docs: DataFrame) -> DataFrame:
    """Link each duplicate non-null text to its lowest document id, as ``(doc_id, peer_id)``."""
    with workspace(docs.sparkSession, "equal-texts") as store:
        digests = store(docs.select("doc_id", unhex(sha2("text", 256)).alias("digest")))
        groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("peer_id"), count("*")
        )
        duplicates = digests.join(
            store(groups.toDF("digest", "peer_id", "n").filter("n > 1")), "digest"
        )
        return materialize(
            duplicates.filter("doc_id <> peer_id").select("doc_id", "peer_id")
        )


def shared_passage_links(docs: DataFrame, min_chars: int = 50) -> DataFrame:
    """Link each duplicate passage to its lowest document id, as ``(doc_id, peer_id)``.

    A passage is a trimmed line of at least ``min_chars`` characters; shorter lines match by chance.
    A null text has no passages. Documents that share several passages get one link per passage.
    """
    lines = docs.select("doc_id", explode(split("text", r"[\r\n]")).alias("line"))
    passages = lines.select("doc_id", trim("line").alias("text"))
    return equal_text_links(passages.filter(F.length("text") >= min_chars))


def _propose_moves(assignments: DataFrame, edges: DataFrame, step: int) -> DataFrame:
    """Add each node's ``degree``, same-shard degree (``at_home``), best ``target`` and ``gain``.

    A node may follow only smaller ids in even steps and only larger ids in odd steps, which stops
    two neighbours from swapping shards indefinitely.
    """
    may_follow = col("peer") > col("node") if step % 2 else col("peer") < col("node")
    votes = (
        edges.join(assignments.selectExpr("node AS peer", "shard AS target"), "peer")
        .groupBy("node", "target")
        .agg(count("*").alias("votes"), F.max(may_follow).alias("may_follow"))
    )
    is_current_shard = col("target") == col("shard")
    candidate = struct("votes", xxhash64("target", lit(step)).alias("draw"), "target")
    return (
        votes.join(assignments, "node")
        .groupBy(*assignments.columns)
        .agg(
            F.sum("votes").alias("degree"),
            F.sum(when(is_current_shard, col("votes")).otherwise(0)).alias("at_home"),
            F.max(when(col("may_follow") & ~is_current_shard, candidate)).alias("best"),
        )
        .selectExpr("* EXCEPT (best)", "best.target", "best.votes - at_home AS gain")
    )


def _compute_move_quotas(proposals: DataFrame, capacity: float) -> DataFrame:
    """Return the ``share`` of proposed moves to accept for each shard, target and gain.

    The quota from one shard to another is the weight proposed in the opposite direction, which
    needs no extra capacity, plus a proportional part of the target's free capacity.
    """
    weight = F.sum("weight")
    free_capacity = proposals.groupBy(col("shard").alias("target")).agg(
        (capacity - weight).alias("room")
    )
    flows = proposals.filter("gain > 0").groupBy("shard", "target", "gain")
    flows = flows.agg(weight.alias("weight"))
    directed_window = Window.partitionBy("shard", "target")
    undirected_window = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    demand = weight.over(directed_window)
    quota = least(demand, col("both_ways") - demand)
    quota += col("room") * demand / weight.over(Window.partitionBy("target"))
    higher_gain_weight = weight.over(directed_window.orderBy(desc("gain"))) - col(
        "weight"
    )
    return (
        flows.withColumn("both_ways", weight.over(undirected_window))
        .join(free_capacity, "target")
        .select(
            "shard",
            "target",
            "gain",
            ((quota - higher_gain_weight) / col("weight")).alias("share"),
        )
    )


def _propagate_labels(
    assignments: DataFrame, edges: DataFrame, capacity: float, store: Store
) -> DataFrame:
    """Move nodes until the edge cut stops shrinking, and return the best assignment found."""
    cut_history = []
    for step in itertools.count():
        proposals = store(_propose_moves(assignments, edges, step))
        edge_cut = proposals.selectExpr("sum(degree - at_home)").first()[0] or 0
        if not cut_history or edge_cut < cut_history[-1]:
            best = proposals.select(*assignments.columns, "at_home")
        cut_history.append(min([edge_cut, *cut_history]))
        if edge_cut == 0 or (
            step >= 2 and cut_history[-1] > cut_history[-3] * (1 - _MIN_PROGRESS)
        ):
            return best
        uniform = hash_uniform("node", lit(step))
        shard = when(uniform < col("share"), col("target")).otherwise(col("shard"))
        quotas = store(_compute_move_quotas(proposals, capacity))
        with_quotas = proposals.join(quotas, ["shard", "target", "gain"], "left")
        assignments = with_quotas.withColumn("shard", shard).select(
            *assignments.columns
        )


def _with_random_running_total(
    df: DataFrame, group: Column, weight_col: str, *order_by: Column
) -> DataFrame:
    """Add a running total of ``weight_col`` per group, ordered by ``order_by``, then node hash."""
    node_hash = xxhash64("node", lit(weight_col))
    bucket = struct(*order_by, floor(node_hash / 2.0**64 * bucket_count(df)))
    return with_running_total(df, group, bucket, [node_hash, "node"], col(weight_col))


def _shard_loads(
    assignments: DataFrame, num_shards: int, weight_col: str = "weight"
) -> list[int]:
    loads = dict(assignments.groupBy("shard").sum(weight_col).collect())
    return [loads.get(shard, 0) for shard in range(num_shards)]


def _long_array_literal(values: list[int]) -> Column:
    return split(lit(" ".join(map(str, values))), " ").cast("array<long>")


def _fill_shards(unassigned: DataFrame, free_capacities: list[int]) -> DataFrame:
    """Assign each node to the free capacity range containing its cumulative weight midpoint."""
    offsets = _long_array_literal([0, *itertools.accumulate(free_capacities)][:-1])
    midpoint = col("running_total") - col("weight") / 2
    strides = lit(
        [1 << power for power in reversed(range(len(free_capacities).bit_length()))]
    )
    shard = aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(offsets, acc + stride) <= midpoint, acc + stride
        ).otherwise(acc),
    )
    return _with_random_running_total(unassigned, lit(0), "weight").select(
        *unassigned.columns, shard.alias("shard")
    )


def _permute_slots(position: Column, lengths: list[int]) -> Column:
    """Permute positions within each shard to spread adjacent rows apart, without a shuffle.

    A stride that is coprime with the shard's length visits every slot exactly once.
    """

    def coprime_stride(length: int) -> int:
        strides = itertools.count(round(length * _GOLDEN_SECTION))
        return next(stride for stride in strides if math.gcd(stride, length) == 1)

    stride = get(
        _long_array_literal([coprime_stride(length) for length in lengths]), "shard"
    )
    return (
        position.cast("decimal(19, 0)")
        * stride
        % get(_long_array_literal(lengths), "shard")
    ).cast("long")


def partition_graph(
    nodes: DataFrame, links: DataFrame, num_shards: int, store: Store
) -> DataFrame:
    """Add a ``shard`` to materialized ``(node, weight)`` rows, cutting few ``(node, peer)`` links.

    Weights must be positive integers. Regardless of the links, each shard's weight differs from an
    even split by at most the weight of the heaviest node.
    """
    total_weight = nodes.selectExpr("sum(weight)").first()[0] or 0
    capacities = [(total_weight + shard) // num_shards for shard in range(num_shards)]
    symmetrize_expr = "stack(2, node, peer, peer, node) AS (node, peer)"
    edges = links.filter("node <> peer").selectExpr(symmetrize_expr)
    initial = nodes.withColumn(
        "shard", pmod(xxhash64("node"), lit(num_shards)).cast("int")
    )
    assignments = _propagate_labels(
        initial, store(edges.distinct()), total_weight / num_shards, store
    )
    loads = _shard_loads(assignments, num_shards)
    if any(load > capacity for load, capacity in zip(loads, capacities)):
        # Moves are accepted at random, so a shard may overflow. Evict its least connected nodes.
        ranked = _with_random_running_total(
            assignments, col("shard"), "weight", -ceil(log1p("at_home"))
        )
        within_capacity = col("running_total") <= get(
            _long_array_literal(capacities), "shard"
        )
        assignments = store(ranked.filter(within_capacity))
        loads = _shard_loads(assignments, num_shards)
    free_capacities = [capacity - load for load, capacity in zip(loads, capacities)]
    new_assignments = _fill_shards(
        store(nodes.join(assignments, "node", "anti")), free_capacities
    )
    return store(
        new_assignments.unionByName(assignments.select(*new_assignments.columns))
    )


def shard_documents(docs: DataFrame, links: DataFrame, num_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to the ``(doc_id, text)`` rows, co-locating linked documents.

    ``links`` holds undirected ``(doc_id, peer_id)`` pairs; duplicates, self-loops, nulls and
    unknown ids are ignored. Shards are balanced by ``record_size`` to within one document, so a
    group larger than a shard is split. Slots are contiguous from 0, in a deterministic
    pseudorandom order.

    Rows that share an id, such as the epochs of a data mix, are assigned as one document but get
    slots far apart, so that training does not see them consecutively. A row with a null id is keyed
    by a hash of its text. A null text counts as zero bytes. Other columns are preserved, but
    ``shard`` and ``slot`` are overwritten.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    node = coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("node")
    links = links.select(col("doc_id").cast("long"), col("peer_id").cast("long"))
    with workspace(docs.sparkSession, "shards") as store:
        nodes = docs.select(node, record_size("text").alias("size")).groupBy("node")
        nodes = store(
            nodes.agg(F.sum("size").alias("weight"), count("*").alias("rows"))
        )
        assignments = partition_graph(
            nodes, links.toDF("node", "peer"), num_shards, store
        )
        lengths = _shard_loads(assignments, num_shards, "rows")
        offsets = _with_random_running_total(assignments, col("shard"), "rows")
        offsets = materialize(
            offsets.selectExpr("node", "shard", "running_total - rows AS ahead")
        )
    rows = docs.drop("shard", "slot")
    rows = rows.select(node, xxhash64("text").alias("draw"), struct("*").alias("row"))
    position = (
        col("ahead") + row_number().over(Window.partitionBy("node").orderBy("draw")) - 1
    )
    # A shuffle hash join avoids one of two sorts of the text data.
    assigned_rows = rows.join(offsets.hint("shuffle_hash"), "node")
    return assigned_rows.select(
        "row.*", "shard", _permute_slots(position, lengths).alias("slot")
    )
