"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Every shingle has one hash.  From it come two bottom-k selections:

- The *retained values* are as many of a document's smallest values as any
  similar document must share one of, after the hash has been given a level
  that puts common shingles last.  Documents meet in the inverted lists of
  these values, and only where the value before it differs, since otherwise
  they have met already.
- The *sketch* is a fixed number of plain smallest hashes.  The union of two
  sketches estimates the similarity of two documents that have met.

Three passes verify pairs on the whole shingle sets.  The first takes probable
pairs, and for each document only one of a list, so a group of n copies costs
about n comparisons.  The second takes one pair for each group that the first
has found in a list, and the third every pair that may still join two groups.
For these a *signature* of the whole set, whose distance is never more than that
of the sets, rules out most pairs inside the task that compares the list.
Documents with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidewater.llm.batches import key_map, text_slices, wanted, whole_groups
from tidewater.llm.shingles import TextWords, combined, distinct, node_of, shingle_sets
from tidewater.operators.graph import connect

WORDS = 5
PERCENT = 80

# Hashes in a sketch.  From PROBABLE shared ones on, two documents are probably similar.
SKETCH = 16
PROBABLE = 12
# Bits of a signature.  Sets of more than LARGE shingles fill it, so they are
# ruled out by a longer sketch: of its LONG_SKETCH hashes, documents that are
# 80 % similar share fewer than LONG_SHARED with a probability below 1e-11.
SIGNATURE = 1024
LARGE = 1024
LONG_SKETCH = 64
LONG_SHARED = 26

# Counters that tell common words and shingles from rare ones (by the top bits of their hashes).
COUNTER_BITS = 18
COUNTERS = 1 << COUNTER_BITS
# Rows of one inverted list that are compared in one task.
LIST_BLOCK = 1024
# Pairs of rows that are compared at once.
PAIRS = 1 << 17
TEXT_BYTES = 1 << 20
# Texts that a task remembers, to emit equal ones once.
REMEMBERED = 100_000


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def signature(shingles: np.ndarray) -> bytes:
    """For each of ``SIGNATURE`` bits, whether an odd number of shingles falls on it.

    A shingle that only one of two sets has changes one bit, so signatures
    differ in no more bits than the sets in shingles.
    """
    places = (shingles % np.uint64(SIGNATURE)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=SIGNATURE) & 1).astype(bool)).tobytes()


def marks(shingles: np.ndarray, percent: int) -> tuple[bytes, bytes]:
    """(sketch, signature) of a set; large sets have a longer sketch.

    Sets that may be similar both have a signature or both a long sketch.
    """
    size = LONG_SKETCH if len(shingles) > LARGE else SKETCH
    sketch = (shingles[:size] >> np.uint64(32)).astype(np.uint32).tobytes() if len(shingles) >= SKETCH else b""
    return sketch, signature(shingles) if percent * len(shingles) <= 100 * LARGE else b""


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text, key): equal texts have equal keys."""
    text = F.col(text_col).cast("binary")
    return docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))


def _scan(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, node, n, sketch, signature, key) of every document, where node is null for
    empty sets, and (counter, n): how often words and shingles fall on a counter.

    Word counters come first.  Of the shingle counters a task reports those that
    stand out.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(2 * COUNTERS, np.int64)
        for batch in text_slices(batches, limit=TEXT_BYTES):
            found = TextWords(batch.column(1))
            used[:COUNTERS] += np.bincount(_counter(found.hashes), minlength=COUNTERS)
            shingles, edges = found.shingles(words)
            sets = [distinct(shingles[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
            used[COUNTERS:] += np.bincount(_counter(np.concatenate(sets)), minlength=COUNTERS)
            both = [marks(s, percent) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array([b[0] for b in both], pa.binary()),
                 pa.array([b[1] for b in both], pa.binary()), batch.column(2), pa.nulls(len(sets), pa.int64())], names)
        used[COUNTERS:][used[COUNTERS:] < 4 * used[COUNTERS:].mean() + 4] = 0
        counters = np.flatnonzero(used)
        empty = [pa.nulls(len(counters), kind) for kind in (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*empty[:2], pa.array(used[counters]), *empty[2:], pa.array(counters)], names)

    names = ["id", "node", "n", "sketch", "signature", "key", "counter"]
    return texts.mapInArrow(scan, "id long, node long, n long, sketch binary, signature binary, key long, counter long")


def _rarity(scanned: DataFrame) -> np.ndarray:
    """Logarithms of each word counter's share in all words, of each shingle
    counter, and last of the number of words.  Their number is fixed."""
    counters = scanned.filter("counter is not null").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    total = np.ones(2 * COUNTERS)
    total[counters["counter"].to_numpy()] += counters["n"].to_numpy()
    n_words = total[:COUNTERS].sum()
    total[:COUNTERS] /= n_words
    return np.log2(np.append(total, n_words)).astype(np.float32)


def retained(found: TextWords, words: int, rarity: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int, int]]:
    """(values, size, node) of each text's set: its smallest values, of which a
    set that is ``percent`` similar must have at least one.

    Above the shingle's hash stands a level: how often the shingle is expected
    to occur by its words, or does occur if that is more.  Any order that is the
    same for all documents gives right results; this one keeps unrelated
    documents apart, also those that share a common passage.
    """
    place, _, _ = found.runs(words)
    shingles, edges = found.shingles(words)
    share = np.append(rarity[:COUNTERS][_counter(found.hashes)], np.zeros(words, np.float32))
    expected = rarity[-1] + sum(share[k:k + len(found.hashes)] for k in range(words))
    short = np.repeat(np.diff(found.first) < words, np.diff(edges))
    met = np.maximum(np.where(short, 0, expected[place]), rarity[COUNTERS:-1][_counter(shingles)])
    level = np.clip(np.round(2 * met + 40), 0, 127).astype(np.uint64)
    values = (level << np.uint64(57)) | (shingles >> np.uint64(7))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        one = distinct(values[a:b])
        yield one[:len(one) - -(-percent * len(one) // 100) + 1].view(np.int64), len(one), node_of(distinct(shingles[a:b])) if b > a else 0


def _postings(texts: DataFrame, words: int, rarity: np.ndarray, percent: int) -> DataFrame:
    """(value, before, node, n, place): the retained values of every set."""
    shared = texts.sparkSession.sparkContext.broadcast(rarity)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_slices(batches, limit=TEXT_BYTES):
            parts = [[np.zeros(0, np.int64)] for _ in range(5)]
            for values, n, node in retained(TextWords(batch.column(1)), words, shared.value, percent):
                if n and node not in seen:
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    seen.add(node)
                    size = len(values)
                    for part, column in zip(parts, (values, np.append(node, values[:-1]), np.full(size, node),
                                                    np.full(size, n), np.arange(size))):
                        part.append(column)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(p)) for p in parts],
                                             ["value", "before", "node", "n", "place"])

    return texts.mapInArrow(scan, "value long, before long, node long, n long, place long")


def shared_in_union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows of two sketch matrices: how many of the smallest hashes of the
    union, as many as a sketch has, are in both."""
    both = np.sort(np.concatenate((a, b), axis=1), axis=1)
    again = both[:, 1:] == both[:, :-1]
    return (again & (np.cumsum(~again, axis=1) < a.shape[1])).sum(1)


def _row_pairs(ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows i < j < ends[i], about ``PAIRS`` at a time."""
    later = ends - np.arange(len(ends)) - 1
    total = np.append(0, np.cumsum(later))
    start = 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + PAIRS, "right")) - 1)
        i = np.repeat(np.arange(start, stop), later[start:stop])
        yield i, i + 1 + np.arange(len(i)) - (total[i] - total[start])
        start = stop


def _list_ends(rows: dict[str, np.ndarray], keys: list[str]) -> np.ndarray:
    """For each row, where its list ends."""
    edges = np.flatnonzero(np.any([np.diff(rows[k]) != 0 for k in keys], axis=0)) + 1
    return np.repeat(np.append(edges, len(rows[keys[0]])), np.diff(np.concatenate(([0], edges, [len(rows[keys[0]])]))))


def _near(rows: dict[str, np.ndarray], i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether rows i and j of a list may be similar and have not met before.

    What both have left from this value on must be enough for the similarity.
    """
    n, place, before = rows["n"], rows["place"], rows["before"]
    left = np.minimum(n[i] - place[i], n[j] - place[j])
    return ((100 + percent) * left >= percent * (n[i] + n[j])) & (before[i] != before[j])


def _with_partners(batch: pa.RecordBatch, percent: int) -> np.ndarray:
    """Which rows of inverted lists another row of their list may be similar to.

    Rows of long lists stay, as do those of the first and the last list, which
    may go on in another batch.
    """
    rows = {c: batch.column(k).to_numpy() for k, c in enumerate(batch.schema.names)}
    value = rows["value"]
    kept = (rows["blocks"] > 1) | np.isin(value, value[[0, -1]] if len(value) else value)
    whole = np.flatnonzero(~kept)
    if len(whole):
        lists = {c: v[whole] for c, v in rows.items()}
        for i, j in _row_pairs(_list_ends(lists, ["value"])):
            near = _near(lists, i, j, percent)
            kept[whole[i[near]]] = kept[whole[j[near]]] = True
    return kept


def meeting_lists(postings: DataFrame, percent: int) -> DataFrame:
    """Rows of the lists in which sets meet that have not met in the value before,
    with the number of ``blocks`` that the list has.

    ``postings`` has (value, before, node, n, place): similar sets have a value
    in common, and ``place`` of a set's ``n`` shingles stand before it.

    In lists of one block, rows that no other may be similar to are left out.
    """
    in_list = Window.partitionBy("value")
    ends = {"least": F.min("before").over(in_list), "most": F.max("before").over(in_list),
            "blocks": F.ceil(F.count(F.lit(1)).over(in_list) / LIST_BLOCK)}
    lists = postings.withColumns(ends).filter("least <> most").drop("least", "most")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_with_partners(batch, percent)))

    return lists.mapInArrow(scan, lists.schema)


def _compared(rows: DataFrame, keys: list[str], compare: Callable[[dict], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Distinct pairs (a, b) of nodes that ``compare`` finds in the lists named by ``keys``."""
    rows = rows.repartition(*keys).sortWithinPartitions(*keys, "n", "node")
    names = rows.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            columns = {c: table[c].to_pylist() if pa.types.is_binary(table[c].type) else table[c].to_numpy() for c in names}
            i, j = compare(columns)
            a, b = columns["node"][i], columns["node"][j]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return rows.mapInArrow(scan, "a long, b long").distinct()


def _matrix(values: list[bytes], size: int, kind: type) -> np.ndarray:
    """One row for each value, cut or filled up with zeros to ``size`` bytes."""
    return np.frombuffer(b"".join(v[:size].ljust(size, b"\0") for v in values), kind).reshape(len(values), -1)


def _probable_pairs(lists: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """For each row of a list the first other one that is probably similar.

    Long lists are cut into blocks at random, other ones in each list.
    """
    rows = lists.withColumn("block", F.pmod(F.xxhash64("node", "value"), F.col("blocks")))
    rows = rows.join(nodes.select("node", F.substring("sketch", 1, 4 * SKETCH).alias("sketch")), "node")

    def compare(columns: dict) -> tuple[np.ndarray, np.ndarray]:
        sketch = _matrix(columns["sketch"], 4 * SKETCH, np.uint32)
        small = np.array([not s for s in columns["sketch"]])
        first = np.full(len(small), len(small))
        for i, j in _row_pairs(_list_ends(columns, ["value", "block"])):
            # Rows that have a partner already need no other.
            open_ = _near(columns, i, j, percent) & (first[j] == len(small)) & (columns["node"][i] != columns["node"][j])
            i, j = i[open_], j[open_]
            alike = small[i] | small[j] | (shared_in_union(sketch[i], sketch[j]) >= PROBABLE)
            np.minimum.at(first, j[alike], i[alike])
        j = np.flatnonzero(first < len(small))
        return first[j], j

    return _compared(rows.select("value", "block", "node", "n", "before", "place", "sketch"), ["value", "block"], compare)


def _open_pairs(lists: DataFrame, nodes: DataFrame, labels: DataFrame, percent: int, one_each: bool) -> DataFrame:
    """All pairs of a list with different labels that may be similar, or only one
    for each label.

    Long lists are cut into blocks, of which each pair is compared by itself;
    lists whose rows all have one label are done.
    """
    in_list = Window.partitionBy("value")
    rows = lists.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    rows = rows.withColumns({"least": F.min("label").over(in_list), "most": F.max("label").over(in_list)}).filter("least <> most")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    side = F.when(F.col("block") == F.col("other"), 3).when(F.col("block") < F.col("other"), 1).otherwise(2)
    rows = rows.select("value", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                       "node", "n", "before", "place", "label", side.cast("long").alias("side"))
    sketch = F.when(F.col("n") > LARGE, F.col("sketch")).otherwise(F.lit(b""))
    rows = rows.join(nodes.select("node", sketch.alias("sketch"), "signature"), "node")

    def compare(columns: dict) -> tuple[np.ndarray, np.ndarray]:
        n, label, side = columns["n"], columns["label"], columns["side"]
        bits = _matrix(columns["signature"], SIGNATURE // 8, np.uint64)
        large = np.flatnonzero(n > LARGE)
        place = np.zeros(len(n), np.int64)
        place[large] = np.arange(len(large))
        sketch = _matrix([columns["sketch"][k] for k in large], 4 * LONG_SKETCH, np.uint32) if len(large) else None
        found = [(large[:0], large[:0])]
        ends = _list_ends(columns, ["value", "first", "second"])
        for i, j in _row_pairs(ends):
            near = _near(columns, i, j, percent) & (label[i] != label[j]) & ((side[i] | side[j]) == 3)
            i, j = i[near], j[near]
            long = (n[i] > LARGE) & (n[j] > LARGE)
            i_long, j_long, i, j = i[long], j[long], i[~long], j[~long]
            # Of n[i] + n[j] shingles in all, similar sets differ in so many at most.
            apart = np.bitwise_count(bits[i] ^ bits[j]).sum(1, dtype=np.int64)
            alike = (100 + percent) * apart <= (100 - percent) * (n[i] + n[j])
            found.append((i[alike], j[alike]))
            if len(i_long):
                alike = shared_in_union(sketch[place[i_long]], sketch[place[j_long]]) >= LONG_SHARED
                found.append((i_long[alike], j_long[alike]))
        i, j = (np.concatenate(rows) for rows in zip(*found))
        if one_each:
            order = np.lexsort((i, label[j], ends[j]))
            i, j = i[order], j[order]
            first = np.append(True, (np.diff(label[j]) != 0) | (np.diff(ends[j]) != 0))[:len(j)]
            i, j = i[first], j[first]
        return i, j

    return _compared(rows, ["value", "first", "second"], compare)


def _verified(pairs: DataFrame, fetch: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are at least ``percent`` similar."""
    known = fetch(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()).checkpoint()
    rows = (pairs.join(known.withColumnsRenamed({"node": "a", "shingles": "set_a"}), "a")
                 .join(known.withColumnsRenamed({"node": "b", "shingles": "set_b"}), "b").select("a", "set_a", "b", "set_b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, two in zip(batch.column(1), batch.column(3)):
                both = np.sort(np.concatenate([np.frombuffer(s.as_buffer(), np.uint64) for s in (one, two)]))
                common = int((both[1:] == both[:-1]).sum())
                kept.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2)], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return rows.mapInArrow(verify, "a long, b long")


def linked_sets(lists: DataFrame, nodes: DataFrame, fetch: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """(node, label) of the sets that are linked to another.

    ``lists`` come from ``meeting_lists``; ``nodes`` has (node, n, sketch,
    signature), and ``fetch`` returns (node, shingles) for each of the nodes
    that it is given.
    """
    tried = _probable_pairs(lists, nodes, percent).checkpoint()
    links = _verified(tried, fetch, percent).checkpoint()
    for one_each in (True, False):
        labels = connect(links).withColumnsRenamed({"id": "node", "component": "label"})
        pairs = _open_pairs(lists, nodes, labels, percent, one_each).join(tried, ["a", "b"], "left_anti").checkpoint()
        links = links.unionByName(_verified(pairs, fetch, percent)).checkpoint()
        tried = tried.unionByName(pairs)
    return connect(links).withColumnsRenamed({"id": "node", "component": "label"})


def _sets_of(texts: DataFrame, nodes: DataFrame, asked: DataFrame, words: int) -> DataFrame:
    """(node, shingles) of the nodes in ``asked``.

    ``nodes`` has (node, key), the key being that of one text with this set.
    Only texts with such keys are cut into shingles.
    """
    keys = nodes.join(asked, "node", "left_semi")
    shared = texts.sparkSession.sparkContext.broadcast(key_map(keys, "key"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = (b.filter(pa.array(wanted(shared.value, b.column(2).to_numpy()))) for b in batches)
        for batch in text_slices(named, limit=TEXT_BYTES):
            sets = {node_of(s): s for s in shingle_sets(batch.column(1), words)}
            yield pa.RecordBatch.from_arrays([pa.array(list(sets), pa.int64()), pa.array([s.tobytes() for s in sets.values()], pa.binary())],
                                             ["node", "shingles"])

    return texts.mapInArrow(scan, "node long, shingles binary").join(asked, "node", "left_semi").dropDuplicates(["node"])


def group_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every document.

    Documents are linked when 100 * intersection >= percent * union of their
    sets of shingles (``words`` words without white space, A-Z lower-cased; a
    shorter text is one shingle).  ``component_id`` is the smallest id that
    links reach; that document is kept.  Null texts and texts without words
    have no shingles and stay alone.  Ids are integers; rows with a repeated id
    each count as a document, and the ids decide what is kept.  A document
    without an id is kept only if no document that it is linked to has one.
    """
    texts = _texts(docs, id_col, text_col)
    scanned = _scan(texts, words, percent).checkpoint()
    sets = scanned.filter("counter is null")
    nodes = sets.filter("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), *[F.any_value(c).alias(c) for c in ("n", "sketch", "signature", "key")]).checkpoint()
    lists = meeting_lists(_postings(texts, words, _rarity(scanned), percent), percent).checkpoint()
    labels = linked_sets(lists, nodes, lambda asked: _sets_of(texts, nodes, asked, words), percent)
    member = nodes.select("node", "id").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    lowest = member.groupBy("label").agg(F.min("id").alias("component"))
    member = member.join(lowest, "label").select("node", "component")
    component = F.coalesce("component", "id")
    return (sets.select("id", "node", "n").join(member, "node", "left")
                .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept")))
