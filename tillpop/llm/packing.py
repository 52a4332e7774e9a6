"""Packing of tokenized documents into training sequences of fixed length.

Only the number of pieces of each length matters for a packing plan, so the plan is made
from a table with at most one row per possible length, whatever the corpus holds.  First
Martello and Toth's dominance criterion is applied: where a small set of pieces provably
serves at least as well as any other set around the same piece, it is fixed for good and
leaves the problem.  Best fit by decreasing length places the rest.  Spark then numbers the
pieces of each length and gives every one its place from the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpop.llm.vocabulary import VocabularyFile
from tillpop.session import checkpointed

CAPACITY = 2048
#: The token that ends every document.
END_TOKEN = 0

#: (items, bins): so many sequences hold these (length, pieces) in this order.
Bins = list[tuple[list[tuple[int, int]], int]]


def cut_points(n_tokens: int, capacity: int) -> list[int]:
    """Edges of a document's pieces: all hold ``capacity`` tokens but for the first."""
    first = n_tokens % capacity or capacity
    return [0, *range(first, n_tokens + 1, capacity)]


def tokenize_pieces(docs: DataFrame, vocabulary_file: str, capacity: int = CAPACITY,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every piece of every document.

    ``vocabulary_file`` is a byte-level ``.json`` or a ``.model`` file; a special token whose string
    stands in a text is one token.  A null text is empty and has one piece, the end token.
    """
    vocabulary = VocabularyFile(docs.sparkSession, vocabulary_file)

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = vocabulary.load()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.encode(text or ""), END_TOKEN).astype("<u4")
                edges = cut_points(len(ids), capacity)
                rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInPandas(tokenize, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"))


def fix_dominant_sets(counts: dict[int, int], capacity: int) -> Bins:
    """Take sets that dominate every alternative out of ``counts``; returns their bins.

    For a piece i with room r beside it, let k be the longest piece that fits.  {i, k} dominates
    when whatever else could stand beside i would also fit into the place of k: when k fills the
    room, or no two pieces fit beside i together, or two do but never take more room than k.
    """
    fixed: Bins = []
    changed = True
    while changed:
        changed = False
        for i in sorted(counts, reverse=True):
            while counts.get(i):
                lengths = sorted(length for length, n in counts.items()
                                 if n > (length == i))
                room = capacity - i
                at = bisect_left(lengths, room + 1)
                if not at:  # nothing fits beside it
                    fixed.append(([(i, 1)], counts.pop(i)))
                    changed = True
                    break
                k = lengths[at - 1]
                if k < room and not _one_is_best(lengths[:at], k, room):
                    break
                bins = counts[i] // 2 if i == k else min(counts[i], counts[k])
                fixed.append(([(i, 2)] if i == k else [(i, 1), (k, 1)], bins))
                for length in (i, k):
                    counts[length] -= bins
                for length in {i, k}:
                    if not counts[length]:
                        del counts[length]
                changed = True
    return fixed


def _one_is_best(lengths: list[int], k: int, room: int) -> bool:
    """No two of ``lengths`` take more of the room than ``k``, and three never fit."""
    if 2 * lengths[0] > room:
        return True
    if 3 * lengths[0] <= room:
        return False
    high = len(lengths) - 1
    for low in lengths:
        while high >= 0 and lengths[high] + low > room:
            high -= 1
        if high < 0:
            break
        if lengths[high] + low > k:
            return False
    return True


def best_fit(counts: dict[int, int], capacity: int) -> Bins:
    """Best fit by decreasing length, for all pieces of one length and all equal bins at once."""
    rooms: list[int] = []
    open_bins: dict[int, Bins] = defaultdict(list)

    def put(items: list[tuple[int, int]], bins: int, room: int) -> None:
        if bins:
            if room not in open_bins:
                insort(rooms, room)
            open_bins[room].append((items, bins))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                items, bins = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room], rooms[at]
            else:
                room, items, bins = capacity, [], left
            # A bin that took a piece is the tightest one for the next piece, until it is full.
            each = room // length
            full = min(bins, left // each)
            rest = min(left - full * each, each) if full < bins else 0
            put([*items, (length, each)], full, room - each * length)
            if rest:
                put([*items, (length, rest)], 1, room - rest * length)
            if items:
                put(items, bins - full - bool(rest), room)
            left -= full * each + rest
    return [bins for group in open_bins.values() for bins in group]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> Bins:
    """Bins that hold every counted piece once."""
    counts = {length: n for length, n in counts.items() if n}
    return fix_dominant_sets(counts, capacity) + best_fit(counts, capacity)


def _places(plan: Bins) -> dict[int, np.ndarray]:
    """length -> rows (first number, first sequence, pieces per sequence, offset), by number."""
    places: dict[int, list] = defaultdict(list)
    numbered: dict[int, int] = defaultdict(int)
    sequence = 0
    for items, bins in plan:
        offset = 0
        for length, each in items:
            places[length].append((numbered[length], sequence, each, offset))
            numbered[length] += each * bins
            offset += each * length
        sequence += bins
    return {length: np.array(rows, dtype=np.int64) for length, rows in places.items()}


def number_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``number``, counting from 0 within each length without gaps.

    Pieces of one length are numbered in shares, so that a length as common as the full
    sequence is spread over all tasks.
    """
    shares = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (shared.groupBy("length", "share").agg(F.count("*").alias("n"))
              .select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    return (shared.withColumn("number", F.row_number().over(within) - 1)
            .join(firsts, ["length", "share"])
            .withColumn("number", F.col("number") + F.col("first")).drop("share", "first"))


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.  Only
    documents longer than a sequence are cut.  Pieces fill their sequence without gaps from
    offset 0.  Repeated rows are packed as often as they occur; other columns are ignored.
    """
    pieces = checkpointed(tokenize_pieces(docs, vocabulary_file, capacity, id_col, text_col))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        found = np.zeros((len(lengths), 2), dtype=np.int64)
        for length, rows in numbers.groupby(lengths.to_numpy()).indices.items():
            table, number = places[length], numbers.to_numpy()[rows]
            first, sequence, each, offset = table[
                np.searchsorted(table[:, 0], number, side="right") - 1].T
            found[rows, 0] = sequence + (number - first) // each
            found[rows, 1] = offset + (number - first) % each * length
        return pd.DataFrame(found, columns=["sequence_id", "offset"])

    return (number_pieces(pieces).withColumn("place", place("length", "number"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.*"))
