"""Near-duplicate documents by an exact Jaccard join on word shingles.

Sets that are similar enough differ in few shingles, so they share several of their
rarest ones. Documents that do are candidates, and those that candidates connect form a
group. The sets of a group go into a prefix tree. A traversal shares the overlap of
common beginnings, and leaves a subtree once the shingles that remain cannot bring it
to the threshold.

Documents with equal sets are joined once. Links are reported as components; a
document that a traversal has already put into the largest component needs no
traversal of its own, as all its links would end there or are found from the
other side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tellerflow.llm.storage import stored
from tellerflow.llm.text import LOWER_BYTE_CODES, SpanHasher, add_columns, gather_runs, mix, slices, text_bytes, windows_hash, word_spans
from tellerflow.operators.components import connected_components
from tellerflow.operators.joins import join_counted, possible_matches

#: Counters of how many documents have a shingle, shared by shingles with the same
#: remainder. They only say which shingles count as rare, so their number affects speed alone.
COUNTERS = 1 << 20
#: Documents that share a key are compared pair by pair, unless there are more of them.
PAIRED = 16
#: Similar sets share so many keys at least, unless they have fewer shingles in common.
COMMON_KEYS = 4
#: Larger groups are cut into blocks of about so many sets; a prefix tree holds two of them.
BLOCK_SETS = 1000
#: Bits that tell which texts the prefix trees need. More documents than that only
#: mean that more texts are moved.
FILTER_BITS = 1 << 26
#: Spark's bitmap functions make bitmaps of so many bytes.
BUCKET_BYTES = 4096


def shingles(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every shingle; a shorter text's words form a single one."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    hashes = SpanHasher(data, LOWER_BYTE_CODES).spans(starts, ends)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    found = windows_hash(hashes, words)
    whole = text[: len(found)] == text[words - 1 :][: len(found)]
    rows, values = [text[: len(found)][whole]], [found[whole]]
    for n in range(1, words):
        short = np.flatnonzero(np.diff(first) == n)
        rows.append(short)
        values.append(mix(sum((mix(hashes[first[short] + k] + np.uint64(k)) for k in range(n)), np.full(len(short), n, np.uint64))))
    return np.concatenate(rows), np.concatenate(values)


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order of their hashes, and where each text's begin."""
    rows, values = shingles(column, words)
    order = np.argsort(values)
    order = order[np.argsort(rows[order], kind="stable")]
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return values[new], np.searchsorted(rows[new], np.arange(len(column) + 1))


def common_keys(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many keys a set of each size shares at least with a similar one that is not smaller."""
    return np.minimum(-(-sizes * percent // 100), np.maximum(COMMON_KEYS, 1 + sizes * percent // 2000))


def enough_rare(common: np.ndarray) -> np.ndarray:
    """How many rare keys two sets have to share at least to be candidates, if the other common ones may be frequent."""
    return np.maximum(1, common // 2)


def rare_keys(values: np.ndarray, starts: np.ndarray, percent: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each set as its keys, and where each set's begin.

    Two similar sets share at least `percent` % of the shingles of either. Take the one
    whose keys end first in the order of rarity: it leaves out fewer than that, by
    `common_keys`. So the two have at least so many common keys.
    """
    sizes = np.diff(starts)
    many = sizes - -(-sizes * percent // 100) + common_keys(sizes, percent)
    row = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(row << 40 | counts[values % np.uint64(COUNTERS)], kind="stable")
    rare = np.arange(len(values)) - starts[row] < many[row]
    return values[order][rare], np.concatenate([[0], np.cumsum(many)])


def linking_keys(frequent: np.ndarray, starts: np.ndarray, percent: int, sizes: np.ndarray) -> np.ndarray:
    """Which of the frequent keys have to connect the sets that share them.

    Similar sets without enough rare keys in common share several frequent ones. The
    first of these, in the order of rarity, has all the others after it in both sets.
    So the last frequent keys of a set need not connect it, nor any if it has few.
    """
    common = common_keys(-(-sizes * percent // 100), percent)  # of the smallest similar set
    row = np.repeat(np.arange(len(sizes)), np.diff(starts))
    passed = np.concatenate([[0], np.cumsum(frequent)])
    after = passed[starts[1:]][row] - passed[1:]
    return frequent & (after >= (common - enough_rare(common))[row])


def combine_keys(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys, each with one document only, and a new key for every two documents that this parts.

    The same documents remain connected through shared keys, and a key that very
    many documents have is sent on once for each slice of texts.
    """
    distinct, first, group = np.unique(keys, return_index=True, return_inverse=True)
    parted = np.stack([ids, ids[first][group]], axis=1)
    parted = np.unique(parted[parted[:, 0] != parted[:, 1]], axis=0)
    fresh = mix(mix(parted[:, 0].astype(np.uint64)) + parted[:, 1].astype(np.uint64))
    return np.concatenate([distinct, np.repeat(fresh, 2)]), np.concatenate([ids[first], parted.ravel()])


def count_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents have the shingles of each counter, over all documents."""
    block = 1 << 16

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches):
            values = shingle_sets(batch["text"], words)[0]
            counts += np.bincount((values % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        parts = [part.tobytes() for part in counts.reshape(-1, block)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(block, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    parts = docs.select("text").mapInArrow(run, schema).groupBy("part").applyInArrow(add, schema).collect()
    counts = np.zeros((COUNTERS // block, block), np.int64)
    for part in parts:
        counts[part["part"]] = np.frombuffer(part["counts"], np.int64)
    return counts.ravel()


class PrefixTree:
    """Sorted sets in a tree that stores common beginnings once.

    A node stands for the run of shingles between two branchings. Below the inner
    nodes, every set has a leaf of its own.
    """

    def __init__(self, values: np.ndarray, starts: np.ndarray):
        self.values, self.starts, self.sizes = values, starts, np.diff(starts)
        sets = [values[a:b] for a, b in zip(starts, starts[1:])]
        depth, parent, owner, leaf = [0], [-1], [0], [False]

        def add(deep: int, above: int, of: int, is_leaf: bool) -> int:
            for column, value in zip((depth, parent, owner, leaf), (deep, above, of, is_leaf)):
                column.append(value)
            return len(depth) - 1

        path, before = [0], np.zeros(0, values.dtype)
        for k in sorted(range(len(sets)), key=lambda k: sets[k].astype(">i4").tobytes()):
            m = min(len(before), len(sets[k]))
            differ = before[:m] != sets[k][:m]
            common, below = int(differ.argmax()) if differ.any() else m, None
            while depth[path[-1]] > common:
                below = path.pop()
            if depth[path[-1]] < common:  # a new branching within the run of the node below
                path.append(add(common, path[-1], k, False))
                parent[below] = path[-1]
            leaf_node = add(len(sets[k]), path[-1], k, True)
            if len(sets[k]) > common:
                path.append(leaf_node)
            before = sets[k]
        self.depth, self.owner, self.leaf = np.array(depth), np.array(owner), np.array(leaf)
        above = np.array(parent)
        # a set that others continue gets children too, so leaves may have some
        self.children = np.argsort(above, kind="stable")
        self.first = np.searchsorted(above[self.children], np.arange(len(depth) + 1))
        self.length = self.depth - np.where(above < 0, 0, self.depth[above])
        self.end = starts[self.owner] + self.depth

    def similar(self, query: int, member: np.ndarray, percent: int) -> np.ndarray:
        """Sets that are similar to one of them; `member` marks the query's shingles.

        All branches advance together. A subtree is left once the query's remaining
        shingles cannot lift the overlap so far to the threshold.
        """
        own = self.values[self.starts[query] : self.starts[query + 1]]
        at, overlap, found = np.zeros(1, np.int64), np.zeros(1, np.int64), []
        while len(at):
            many = self.first[at + 1] - self.first[at]
            at, overlap = self.children[gather_runs(self.first[at], many)], np.repeat(overlap, many)
            length = self.length[at]
            ends = np.cumsum(length)
            passed = np.concatenate([[0], np.cumsum(member[self.values[gather_runs(self.end[at] - length, length)]])])
            overlap = overlap + passed[ends] - passed[ends - length]
            union = len(own) + self.depth[at] - overlap
            found.append(self.owner[at[self.leaf[at] & (100 * overlap >= percent * union)]])
            rest = len(own) - np.searchsorted(own, self.values[self.end[at] - 1], side="right")
            open_ = 100 * (overlap + rest) >= percent * union
            at, overlap = at[open_], overlap[open_]
        return np.concatenate(found)


def tree_links(values: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """Component number of each set, given sorted sets that are not empty, one after the other."""
    n = len(starts) - 1
    if not n:
        return np.zeros(0, np.int64)
    names, dense = np.unique(values, return_inverse=True)
    tree = PrefixTree(dense, starts)
    # a set whose shingles many others have is likely to link most of them at once
    central = np.add.reduceat(np.bincount(dense)[dense], starts[:-1]) / tree.sizes
    component, asked, member = np.arange(n), np.zeros(n, bool), np.zeros(len(names), bool)
    while True:
        left = np.flatnonzero(~asked & (component != np.bincount(component).argmax()))
        if not len(left):
            return component
        query = left[central[left].argmax()]
        asked[query] = True
        own = dense[starts[query] : starts[query + 1]]
        member[own] = True
        linked = component[tree.similar(query, member, percent)]
        member[own] = False
        component[np.isin(component, linked)] = linked.min()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of `words`-word shingles have a Jaccard similarity of `percent` % or more.

    Returns doc_id, n_shingles and component_id (the smallest doc_id reachable by
    links) for each row. Words are runs of characters other than ASCII white space,
    with A-Z in lower case. Null texts and texts without words link with nothing,
    and neither do rows without a doc_id. Rows that share a doc_id link as one document.
    """

    def summarise(column: pa.Array) -> list[pa.Array]:
        values, starts = shingle_sets(column, words)
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(k)))]) for k in (1, 2)]
        equal = [(s[starts[1:]] - s[starts[:-1]]).view(np.int64) for s in sums]
        return [pa.array(np.diff(starts)), *map(pa.array, equal)]

    sets = stored(add_columns(docs.select("doc_id", "text"), "text", "n_shingles long, key1 long, key2 long", summarise).drop("text"), "shingle_sets")
    usable = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    leaders = stored(usable.groupBy("key1", "key2").agg(F.min("doc_id").alias("leader"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("n")), "distinct_sets")
    distinct = _likely(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text"), leaders.select(F.col("leader").alias("node")))
    candidates = connected_components(_candidates(distinct, count_shingles(docs, words), words, percent))
    groups = candidates.join(leaders.select(F.col("leader").alias("node"), "n_shingles"), "node")
    links = _verified(docs, stored(groups, "shingle_groups"), words, percent)
    copies = _copies(usable, leaders)
    joined = connected_components(links.unionByName(copies))
    return sets.join(joined, sets["doc_id"] == joined["node"], "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _candidates(docs: DataFrame, counts: np.ndarray, words: int, percent: int) -> DataFrame:
    """Pairs of documents that connect all similar ones, and few others.

    Two documents are a pair if their sizes allow it and they share enough keys that at
    most PAIRED documents have. A more frequent key connects its documents without that,
    by a pair of each with the first, but only those that `linking_keys` names. Rows of
    such a key have size 0. Keys of a single document are left out before rows are shuffled.
    """
    shared_counts = docs.sparkSession.sparkContext.broadcast(counts)

    def choose(column: pa.Array) -> list[pa.Array]:
        values, starts = shingle_sets(column, words)
        found, first = rare_keys(values, starts, percent, shared_counts.value)
        return [pa.array(np.diff(starts)), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(found.view(np.int64)))]

    chosen = stored(add_columns(docs, "text", "size long, keys array<long>", choose).drop("text"), "shingle_keys")
    key_bits = docs.sparkSession.sparkContext.broadcast(_key_bits(chosen))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch["keys"].offsets.to_numpy().astype(np.int64)
            starts, found = starts - starts[0], batch["keys"].flatten().to_numpy().view(np.uint64)
            sizes = batch["size"].to_numpy()
            place = (found % np.uint64(FILTER_BITS)).astype(np.int64)
            several, frequent = ((bits[place >> 3] >> (place & 7) & 1).astype(bool) for bits in key_bits.value)
            # of the keys that similar sets have to share, only as many can be frequent as the set has
            common, passed = common_keys(sizes, percent), np.concatenate([[0], np.cumsum(frequent)])
            enough = np.maximum(enough_rare(common), common - np.diff(passed[starts]))
            ids, size, enough = (np.repeat(column, np.diff(starts)) for column in (batch["doc_id"].to_numpy(), sizes, enough))
            linking, rare = linking_keys(frequent, starts, percent, sizes), several & ~frequent
            joined, joined_ids = combine_keys(found[linking], ids[linking])
            none = np.zeros(len(joined), np.int64)
            columns = [found[rare], joined], [ids[rare], joined_ids], [size[rare], none], [enough[rare], none]
            key, doc_id, size, enough = map(np.concatenate, columns)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *map(pa.array, (doc_id, size, enough))], ["key", "doc_id", "size", "enough"])

    same = Window.partitionBy("key").orderBy("doc_id")
    every, before = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing), same.rowsBetween(-PAIRED, -1)
    met = chosen.mapInArrow(keys, "key long, doc_id long, size long, enough long").select(
        "*", F.count("*").over(every).alias("n"), F.min("size").over(every).alias("least"), F.first("doc_id").over(every).alias("first")
    )
    none = F.lit(0).cast("long")
    to_first = F.array(F.struct(F.col("first").alias("doc_id"), none.alias("size"), none.alias("enough")))
    others = F.when(F.col("least") == 0, to_first).otherwise(F.collect_list(F.struct("doc_id", "size", "enough")).over(before))
    pairs = met.where("n > 1").select("doc_id", "size", "enough", others.alias("others")).withColumn("other", F.explode("others"))
    small, large = F.least("size", "other.size"), F.greatest("size", "other.size")
    fitting = pairs.where((F.col("doc_id") != F.col("other.doc_id")) & ((small == 0) | (100 * small >= percent * large)))
    ends = F.least("doc_id", "other.doc_id").alias("doc_id"), F.greatest("doc_id", "other.doc_id").alias("other")
    common = fitting.select(*ends, F.least("enough", "other.enough").alias("enough")).groupBy("doc_id", "other").agg(F.count("*").alias("n"), F.min("enough").alias("enough"))
    return common.where("n >= enough").select("doc_id", "other")


def _key_bits(chosen: DataFrame) -> np.ndarray:
    """Two rows of FILTER_BITS bits: keys that several documents have, and those that more than PAIRED have.

    Keys that share a bit with such a one count as such too.
    """
    place = F.pmod("key", F.lit(FILTER_BITS)) + 1
    several = chosen.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    placed = several.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("position"), "n").repartition("bucket")
    frequent = F.when(F.col("n") > PAIRED, F.col("position"))
    found = placed.groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("several"), F.bitmap_construct_agg(frequent).alias("frequent"))
    bits = np.zeros((2, -(-FILTER_BITS // (8 * BUCKET_BYTES)), BUCKET_BYTES), np.uint8)
    for row in found.collect():
        bits[:, row["bucket"] - 1] = [np.frombuffer(row[name], np.uint8) for name in ("several", "frequent")]
    return bits.reshape(2, -1)


def _copies(sets: DataFrame, leaders: DataFrame) -> DataFrame:
    """A link from each document to the smallest one with an equal set."""
    shared = leaders.where("n > 1").select("key1", "key2", "leader")
    return sets.join(shared, ["key1", "key2"]).where("doc_id != leader").select("doc_id", F.col("leader").alias("other"))


def _verified(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect what is similar within each group of candidates.

    A group of more than BLOCK_SETS sets is cut into blocks by hash, and every two
    blocks meet in a tree of their own. Group sizes come by a join that spreads the
    rows of large groups, and no task has to hold more than two blocks.
    """
    sizes = stored(groups.groupBy("component").agg(F.count("*").alias("n")), "shingle_group_sizes")
    blocks = F.ceil(F.col("n") / BLOCK_SETS)
    cut = join_counted(groups, sizes, "component", "n").select("node", "component", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).alias("block"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("block")) | (F.col("blocks") == 1))
    trees = F.transform(others, lambda other: F.concat_ws("-", "component", F.least("block", other), F.greatest("block", other)))
    # stored, so that the planner knows its size: texts stay in place while it is small
    placed = stored(cut.select("node", trees.alias("trees")), "shingle_trees")

    def sets(column: pa.Array) -> list[pa.Array]:
        values, starts = shingle_sets(column, words)
        return [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values.view(np.int64)))]

    texts = _likely(docs.select("doc_id", "text"), placed).join(placed, F.col("doc_id") == F.col("node")).select("doc_id", "text", "trees")
    members = add_columns(texts, "text", "shingles array<long>", sets).select(F.explode("trees").alias("tree"), "doc_id", "shingles")
    members = members.repartition("tree").sortWithinPartitions("tree", "doc_id")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree in _runs(batches, "tree"):
            ids, column = tree["doc_id"].to_numpy(), tree["shingles"]
            starts = column.offsets.to_numpy().astype(np.int64)
            component = tree_links(column.flatten().to_numpy().view(np.uint64), starts - starts[0], percent)
            frame = pd.DataFrame({"doc_id": ids, "component": component})
            frame["other"] = frame.groupby("component")["doc_id"].transform("min")
            frame = frame[frame["doc_id"] != frame["other"]]
            yield pa.RecordBatch.from_pandas(frame[["doc_id", "other"]], preserve_index=False)

    return members.mapInArrow(join, "doc_id long, other long")


def _likely(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """The documents whose doc_id may be a node of `placed`, so that few other texts are shuffled."""
    hashed = lambda name: F.xxhash64(F.col(name).cast("long"))
    return possible_matches(docs, hashed("doc_id"), placed.select(hashed("node")), FILTER_BITS)


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Rows with the same key together, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = batch[key].dictionary_encode().indices.to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(codes)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            part = batch.slice(a, b - a)
            if held and held[-1][key][0] != part[key][0]:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
