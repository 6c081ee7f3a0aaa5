"""Near duplicates by a chosen-path set similarity join.

A document is the set of its five-word shingles.  Every tree starts with all documents in one node and sends
them down paths: a node picks one or two of the documents' minwise tokens, and documents with the same token
go to the same child.  Nodes small enough are compared exhaustively, first by all minwise tokens, then on the
full shingle sets.  Similar documents part at each step only as often as they differ, so a few independent
trees bring nearly every similar pair together in some small node: a pair with similarity 0.85 is missed by
one level of eight trees about once in four million times.

Documents with equal sets are one before the trees start, so copies cost nothing.  A node that stays large is
a crowd around some text: its altered copies, or pages made from one template.  All of a crowd is compared with
its centre, the document most like the others.  Then the crowd is parted by what its documents have and the
centre lacks: one path for each such token, so the shared template no longer holds them together.  Two similar
documents either share such a token, or are both as much like the centre as like each other.  The work grows in
proportion to the crowd.  Parts that stay large are crowds with centres of their own; after ``PARTINGS`` rounds
whatever is still together is compared pair by pair, in blocks.  Verified links give the groups: connected
components, named by their smallest id.

Rows: texts without words, NULL ones included, have no shingles and are linked with nothing; a text with
fewer than five words is one shingle.  A row with a NULL id is linked with nothing and stays.  Rows that
repeat an id share its group.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeledger.llm.components import connected_components
from changeledger.llm.words import SPACED_FOLDED, Words, mix, scan_texts, shingle_hashes, small_batches, text_column
from changeledger.session import new_work_dir

SHINGLE_WORDS = 5
#: Documents are linked from this share of common shingles on, in percent of all shingles of the two, unless told otherwise.
SIMILARITY_PERCENT = 85
TOKENS = 128
TREES = 8
#: Documents that a node compares exhaustively.
NODE_SIZE = 2048
#: Levels after which documents that still share a large node are a crowd.  More levels would part similar pairs.
LEVELS = 6
#: Times that a crowd is parted by what its centre lacks, before its documents are compared pair by pair.
PARTINGS = 4
#: Shingles, about, that a task compares at once.  A cluster of longer texts is compared in blocks.
CLUSTER_SHINGLES = 8_000_000
#: Documents of a node, about, that tell what is typical of it.
TYPICAL_OF = 256
#: Pairs whose tokens agree so many standard deviations less than the threshold are not compared in full.
TOKEN_MARGIN = 3.2

_FACTORS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
_PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, tokens binary"


def shingle_set(words: Words, document: int, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Different shingles of a document, sorted by hash."""
    found = np.sort(shingle_hashes(words.hashes[words.first[document]:words.first[document + 1]], size))
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each of ``TOKENS`` random orders of all shingles, 32 bits of the smallest one in the set."""
    smallest = np.full(TOKENS, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096]
        np.minimum(smallest, (part[None, :] * _FACTORS[:, None]).min(axis=1), out=smallest)
    return (mix(smallest) >> np.uint64(32)).astype(np.uint32)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = text_column(batch, "text")
        sizes, first, second, tokens = [], [], [], []
        for words in scan_texts(texts, SPACED_FOLDED):
            for k in range(words.documents()):
                shingles = shingle_set(words, k)
                sizes.append(len(shingles))
                first.append(int(shingles.sum(dtype=np.uint64).astype(np.int64)))
                second.append(int(mix(shingles).sum(dtype=np.uint64).astype(np.int64)))
                tokens.append(minwise_tokens(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
             pa.array(tokens, pa.binary())], names=["doc_id", "n_shingles", "set_a", "set_b", "tokens"])


def _least_agreeing(similarity: int) -> int:
    """Tokens that two documents have in common if they may be similar."""
    share = similarity / 100
    return round(TOKENS * share - TOKEN_MARGIN * (TOKENS * share * (1 - share)) ** 0.5)


def _branch(similarity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send documents from their nodes to children, one or two each: 1 / threshold on average."""
    for batch in batches:
        if not batch.num_rows:
            continue
        nodes = mix(batch.column(0).to_numpy().view(np.uint64))
        tokens = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, TOKENS)
        rows = np.arange(len(nodes))
        chosen = (nodes % np.uint64(TOKENS)).astype(np.int64)
        children = mix(nodes ^ (tokens[rows, chosen].astype(np.uint64) << np.uint64(7) | chosen.astype(np.uint64)))
        twice = (nodes >> np.uint64(32)) % np.uint64(1000) < round(1000 * (100 / similarity - 1))
        other = ((nodes >> np.uint64(16)) % np.uint64(TOKENS)).astype(np.int64)
        again = np.flatnonzero(twice & (other != chosen))
        more = mix(nodes[again] ^ (tokens[again, other[again]].astype(np.uint64) << np.uint64(7) | other[again].astype(np.uint64)))
        ids = batch.column(1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([children, more]).view(np.int64)), pa.concat_arrays([ids, ids.take(pa.array(again))])],
            names=["node", "doc_id"])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep 8 bits of each token, which is enough to compare the documents of a node."""
    for batch in batches:
        short = [np.frombuffer(t, np.uint32).astype(np.uint8).tobytes() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(short, pa.binary())], names=["doc_id", "sketch"])


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of one value of the first column at a time, from batches ordered by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[-1].column(0)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            held.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def components_of(adjacent: np.ndarray) -> np.ndarray:
    """The smallest member of each member's component, from a symmetric matrix of links."""
    labels = np.arange(len(adjacent))
    while True:
        lowest = np.where(adjacent, labels[None, :], len(labels)).min(axis=1)
        fresh = np.minimum(labels, lowest)
        fresh = fresh[fresh]
        if (fresh == labels).all():
            return labels
        labels = fresh


def _similar_in_nodes(similarity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of documents in a node whose tokens agree enough for a full comparison.

    Documents with the same ``label`` are linked already and not compared with each other.
    """
    least = _least_agreeing(similarity)
    for node in _grouped(batches):
        ids = node.column(1).to_numpy()
        tokens = np.frombuffer(b"".join(node.column(2).to_pylist()), np.uint8).reshape(-1, TOKENS)
        agree = np.zeros((len(ids), len(ids)), np.uint8)
        for k in range(TOKENS):
            agree += tokens[:, k, None] == tokens[None, :, k]
        labels = node.column(3).to_numpy()
        groups = components_of((agree >= least) & (labels[:, None] != labels[None, :]))
        counts = np.bincount(groups, minlength=len(ids))
        member = counts[groups] > 1
        # The same documents meet in several trees; a name made of the members lets one group stand for all.
        names = np.zeros(len(ids), np.uint64)
        np.add.at(names, groups, mix(ids.view(np.uint64)))
        yield pa.RecordBatch.from_arrays([pa.array(mix(names[groups[member]]).view(np.int64)), pa.array(ids[member])],
                                         names=["cluster", "doc_id"])


def _typical(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent value of each token among some documents of a node."""
    for node in _grouped(batches):
        tokens = np.frombuffer(b"".join(node.column(1).to_pylist()), np.uint8).reshape(-1, TOKENS)
        typical = np.array([np.bincount(tokens[:, k]).argmax() for k in range(TOKENS)], np.uint8)
        yield pa.RecordBatch.from_arrays([node.column(0).chunk(0)[:1], pa.array([typical.tobytes()], pa.binary())], names=["node", "typical"])


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many tokens of a document are typical of its node."""
    for batch in batches:
        own, typical = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, TOKENS) for k in (2, 3))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array((own == typical).sum(axis=1))],
                                         names=["node", "doc_id", "agreeing"])


def _beyond_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send documents of a crowd to one node for each token that its centre lacks."""
    for batch in batches:
        own, centre = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(-1, TOKENS) for k in (3, 4))
        rows, places = np.nonzero(own != centre)
        crowds = mix(batch.column(0).to_numpy().view(np.uint64))
        nodes = mix(crowds[rows] ^ (own[rows, places].astype(np.uint64) << np.uint64(7) | places.astype(np.uint64)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), *(batch.column(k).take(pa.array(rows)) for k in (1, 2))],
                                         names=["node", "doc_id", "label"])


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of some sets."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    lengths = np.diff(np.append(starts, len(shingles)))
    number = np.repeat(np.cumsum(lengths > 1) - 1, lengths)
    shared = np.repeat(lengths > 1, lengths)
    number, owner = number[shared], owner[shared]
    total = np.zeros((n, n), np.int64)
    rows = max(1, (2 << 20) // n)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, rows):
        start, end = np.searchsorted(number, [low, low + rows])
        holds = np.zeros((rows, n), np.float32)
        holds[number[start:end] - low, owner[start:end]] = 1
        total += (holds.T @ holds).astype(np.int64)
    return total


def _verify(similarity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the documents of each cluster on their full sets; every document points to its smallest partner."""
    for cluster in _grouped(batches):
        table = cluster.combine_chunks().to_batches()[0]
        sets = [shingle_set(words, k) for words in scan_texts(text_column(table, "text"), SPACED_FOLDED)
                for k in range(words.documents())]
        ids = table.column(1).to_numpy()
        common = common_shingles(sets)
        sizes = np.array([len(s) for s in sets])
        either = sizes[:, None] + sizes[None, :] - common
        linked = (100 * common >= similarity * either) & (common > 0)
        groups = components_of(linked)
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, groups, ids)
        to = smallest[groups]
        yield pa.RecordBatch.from_arrays([pa.array(ids[to != ids]), pa.array(to[to != ids])], names=["a", "b"])


def _nodes(documents: DataFrame, path: str, node_size: int, trees: int, similarity: int) -> tuple[DataFrame, DataFrame | None]:
    """Grow all trees level by level.

    Returns ``node, doc_id`` of nodes with at most ``node_size`` documents, and ``node, size, doc_id`` of those
    that stay larger, if there are any.
    """
    spark = documents.sparkSession
    roots = F.explode(F.array(*[F.lit(-1 - tree).cast("long") for tree in range(trees)]))
    rows = documents.select(roots.alias("node"), "doc_id", "tokens")
    small, crowded = [], None
    for level in range(LEVELS):
        rows.mapInArrow(partial(_branch, similarity), "node long, doc_id long").write.parquet(f"{path}/paths-{level}")
        paths = spark.read.parquet(f"{path}/paths-{level}")
        paths.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1").write.parquet(f"{path}/nodes-{level}")
        nodes = spark.read.parquet(f"{path}/nodes-{level}")
        small.append(paths.join(nodes.where(F.col("size") <= node_size), "node").select("node", "doc_id"))
        large = nodes.where(F.col("size") > node_size)
        if large.isEmpty():
            break
        rows = paths.join(large, "node").select("node", "doc_id").join(documents, "doc_id").select("node", "doc_id", "tokens")
    else:
        crowded = paths.join(large, "node").select("node", "size", "doc_id")
    out = small[0]
    for more in small[1:]:
        out = out.unionByName(more)
    return out, crowded


def _crowds(crowded: DataFrame, sketches: DataFrame, path: str) -> DataFrame:
    """``centre, doc_id, agreeing`` of large nodes; nodes around the same centre are one crowd."""
    spark = crowded.sparkSession
    crowded.join(sketches.hint("merge"), "doc_id").select("node", "size", "doc_id", "sketch").write.parquet(f"{path}/crowded")
    members = spark.read.parquet(f"{path}/crowded")
    some = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / TYPICAL_OF)) == 0
    typical = (members.where(some).select("node", "sketch").repartition("node").sortWithinPartitions("node")
               .mapInArrow(_typical, "node long, typical binary"))
    (members.join(typical, "node").select("node", "doc_id", "sketch", "typical")
     .mapInArrow(_agreement, "node long, doc_id long, agreeing long").write.parquet(f"{path}/agreement"))
    agreement = spark.read.parquet(f"{path}/agreement")
    centres = agreement.groupBy("node").agg(F.max(F.struct("agreeing", (-F.col("doc_id")).alias("id"))).alias("most"))
    (agreement.join(centres.select("node", (-F.col("most.id")).alias("centre")), "node")
     .groupBy("centre", "doc_id").agg(F.max("agreeing").alias("agreeing")).write.parquet(f"{path}/crowds"))
    return spark.read.parquet(f"{path}/crowds")


def _around_centres(crowds: DataFrame, node_size: int, similarity: int) -> DataFrame:
    """Clusters of a crowd's centre and some documents like it."""
    like = crowds.where((F.col("agreeing") >= _least_agreeing(similarity)) & (F.col("doc_id") != F.col("centre")))
    blocks = like.groupBy("centre").agg(F.ceil(2 * F.count(F.lit(1)) / node_size).alias("blocks"))
    placed = like.join(blocks, "centre").select(
        F.xxhash64("centre", F.pmod(F.xxhash64("doc_id"), "blocks")).alias("cluster"), "centre", "doc_id")
    return placed.select("cluster", "doc_id").unionByName(placed.select("cluster", F.col("centre").alias("doc_id")).distinct())


def _labelled(crowds: DataFrame, groups: DataFrame) -> DataFrame:
    """``centre, doc_id, label`` of crowds that ``groups`` has not linked as a whole."""
    labelled = (crowds.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .select("centre", "doc_id", F.coalesce("component", "doc_id").alias("label")))
    apart = labelled.groupBy("centre").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    return labelled.join(apart.select("centre"), "centre", "left_semi")


def _part(labelled: DataFrame, documents: DataFrame, path: str, node_size: int) -> tuple[DataFrame, DataFrame | None]:
    """Part crowds by the tokens that their centres lack.

    Returns ``node, doc_id, label`` of nodes with at most ``node_size`` documents, and ``node, size, doc_id`` of
    larger ones, if there are any.  Nodes with the same documents are one, and linked documents need no node.
    """
    spark = documents.sparkSession
    centres = documents.select(F.col("doc_id").alias("centre"), F.col("tokens").alias("centre_tokens"))
    (labelled.join(documents, "doc_id").join(centres, "centre").select("centre", "doc_id", "label", "tokens", "centre_tokens")
     .mapInArrow(_beyond_centre, "node long, doc_id long, label long").write.parquet(f"{path}/parts"))
    parts = spark.read.parquet(f"{path}/parts")
    (parts.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("members"),
                               F.min("label").alias("least"), F.max("label").alias("most"))
     .where("least < most").groupBy("size", "members").agg(F.min("node").alias("node")).write.parquet(f"{path}/part-sizes"))
    sizes = spark.read.parquet(f"{path}/part-sizes").select("node", "size")
    large = sizes.where(F.col("size") > node_size)
    small = parts.join(sizes.where(F.col("size") <= node_size), "node").select("node", "doc_id", "label")
    return small, None if large.isEmpty() else parts.join(large, "node").select("node", "size", "doc_id")


def _in_blocks(rows: DataFrame, name: str, blocks: DataFrame) -> DataFrame:
    """Deal the documents of each ``name`` into its number of ``blocks``; every two blocks meet under a new name."""
    block, other = F.pmod(F.xxhash64("doc_id"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = rows.join(blocks, name).withColumn("_block", block).withColumn("_other", other)
    pair = F.xxhash64(name, F.least("_block", "_other"), F.greatest("_block", "_other"))
    return dealt.withColumn(name, pair).select(*rows.columns)


def _bounded(clusters: DataFrame, sizes: DataFrame, most: int) -> DataFrame:
    """Clusters of at most ``most`` shingles, about; larger ones are cut into blocks."""
    total = clusters.join(sizes.hint("merge"), "doc_id").groupBy("cluster").agg(F.sum("n_shingles").alias("total"))
    heavy = total.where(F.col("total") > most).select("cluster", F.ceil(2 * F.col("total") / most).alias("blocks"))
    return clusters.join(heavy, "cluster", "left_anti").unionByName(_in_blocks(clusters, "cluster", heavy))


def near_duplicates(docs: DataFrame, node_size: int = NODE_SIZE, trees: int = TREES,
                    similarity: int = SIMILARITY_PERCENT) -> DataFrame:
    """The group of every document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if they share ``similarity`` percent of their shingles.
    ``component_id`` is the smallest id that links lead to, and the document with that id stays.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "near-duplicates")
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    texts.mapInArrow(_profile, _PROFILE).write.parquet(f"{path}/profiles")
    profiles = spark.read.parquet(f"{path}/profiles")

    # One document stands for all with the same shingles.
    (profiles.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "set_a", "set_b")
     .agg(F.min(F.struct("doc_id", "tokens")).alias("one")).select("n_shingles", "set_a", "set_b", "one.*")
     .write.parquet(f"{path}/sets"))
    sets = spark.read.parquet(f"{path}/sets")
    documents = sets.select("doc_id", "tokens")

    sketches = documents.mapInArrow(_sketch, "doc_id long, sketch binary")

    def verified(clusters: DataFrame, name: str) -> DataFrame:
        clusters.write.parquet(f"{path}/{name}-clusters")
        bounded = _bounded(spark.read.parquet(f"{path}/{name}-clusters"), sets.select("doc_id", "n_shingles"), CLUSTER_SHINGLES)
        # A broadcast would serve small inputs only; the merge join is the same plan at every size.
        (bounded.join(texts.hint("merge"), "doc_id").select("cluster", "doc_id", "text")
         .repartition("cluster").sortWithinPartitions("cluster")
         .mapInArrow(partial(_verify, similarity), "a long, b long").write.parquet(f"{path}/{name}-links"))
        return spark.read.parquet(f"{path}/{name}-links")

    nodes, crowded = _nodes(documents, path, node_size, trees, similarity)
    nodes, links, parting = nodes.withColumn("label", F.col("doc_id")), None, 0
    while crowded is not None:
        at = f"{path}/parting-{parting}"
        crowds = _crowds(crowded, sketches, at)
        found = verified(_around_centres(crowds, node_size, similarity), f"centre-{parting}")
        links = found if links is None else links.unionByName(found)
        labelled = _labelled(crowds, connected_components(links, f"{at}/groups"))
        if parting == PARTINGS:
            rest = labelled.withColumnRenamed("centre", "node")
            blocks = rest.groupBy("node").agg(F.ceil(2 * F.count(F.lit(1)) / node_size).alias("blocks"))
            parts, crowded = _in_blocks(rest, "node", blocks), None
        else:
            parts, crowded = _part(labelled, documents, at, node_size)
        nodes, parting = nodes.unionByName(parts), parting + 1
    similar = (nodes.join(sketches.hint("merge"), "doc_id").select("node", "doc_id", "sketch", "label")
               .repartition("node").sortWithinPartitions("node")
               .mapInArrow(partial(_similar_in_nodes, similarity), "cluster long, doc_id long").distinct())
    found = verified(similar, "node")
    links = found if links is None else links.unionByName(found)

    groups = connected_components(links, f"{path}/groups")
    (sets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
     .select("n_shingles", "set_a", "set_b", F.coalesce("component", "doc_id").alias("component_id"))
     .write.parquet(f"{path}/set-groups"))
    group = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (profiles.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(spark.read.parquet(f"{path}/set-groups"), ["n_shingles", "set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", group.alias("component_id"), F.col("doc_id").eqNullSafe(group).alias("kept")))
