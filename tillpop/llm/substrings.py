"""Removal of long byte strings that occur more than once anywhere in a corpus.

Every stretch of ``LENGTH`` bytes holds an anchor: its 48-byte string of the smallest hash, which lies at the
same place in every copy.  The stretches around one anchor form a segment.  Segments that
occur twice as a whole are repeated throughout.  Others can only repeat in part, and only
where their anchor recurs: those meet in shards, each of which builds a suffix array by
Larsson and Sadakane's refinement and finds common prefixes by Kasai's algorithm.  An anchor
with very many different segments is spread over several shards, whose sorted stretches are
then merged.  All texts are compared, and text without recurring anchors never leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpop.session import checkpointed

LENGTH = 200
#: Bytes of a suffix array, and segments of one anchor that a shard takes.
BLOCK_BYTES = 3_000_000
SHARD_SEGMENTS = 8_000

#: Anchors are strings of so many bytes, long enough to recur in copied text only.
_GRAM = 48
_C1, _C2, _C3 = (np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _C2
    return (values ^ (values >> np.uint64(29))) * _C3


def _eights(data: bytes, order: str = "<") -> np.ndarray:
    """The eight bytes from every position on as one number."""
    found = np.empty(max(len(data) - 7, 0), dtype=np.uint64)
    for offset in range(min(8, len(found))):
        found[offset::8] = np.frombuffer(data, f"{order}u8", (len(data) - offset) // 8, offset)
    return found


def segments(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, start, size) of the segments; every stretch lies in exactly one as its own."""
    count = len(data) - length + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 3
    eights = _eights(data)
    size = len(data) - _GRAM + 1
    grams = np.zeros(size, dtype=np.uint64)
    for offset in range(0, _GRAM, 8):
        grams = _mix(grams * _C1 + eights[offset:offset + size])
    # The smallest hash of each stretch, the first of equals, by running minima of blocks.
    width = length - _GRAM + 1
    places = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(places) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(places)] = places
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(back[:count], ahead[width - 1:width - 1 + count]) & np.uint64(0xFFFFFFFF)
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    ends = np.r_[starts[1:], count]
    return (grams[least[starts].astype(np.int64)].view(np.int64), starts, ends - starts + length - 1)


def suffix_order(data: bytes) -> np.ndarray:
    """The suffix array: positions sorted by all that follows, doubling the compared length."""
    padded = data + bytes(8)
    first = _eights(padded, ">")[:len(data)]
    order = np.argsort(first)
    new = np.r_[True, first[order[1:]] != first[order[:-1]]]
    rank = np.empty(len(data), dtype=np.int64)  # a group's rank is the place of its first suffix
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(data)), 0))
    known = 8
    while known < len(data):
        # Only groups of equal suffixes are sorted further, by what follows the known part.
        sorted_rank = rank[order]
        tied = np.zeros(len(order), dtype=bool)
        tied[1:] = sorted_rank[1:] == sorted_rank[:-1]
        tied[:-1] |= tied[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            break
        suffixes = order[places]
        after = suffixes + known
        next_rank = np.where(after < len(data), rank[np.minimum(after, len(data) - 1)] + 1, 0)
        group = rank[suffixes]
        again = np.argsort(group * (len(data) + 1) + next_rank)
        suffixes, group, next_rank = suffixes[again], group[again], next_rank[again]
        order[places] = suffixes
        new = np.r_[True, (group[1:] != group[:-1]) | (next_rank[1:] != next_rank[:-1])]
        rank = rank.copy()
        rank[suffixes] = places[np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))]
        known *= 2
    return order


def repeated_stretches(data: bytes, starts: np.ndarray, counts: np.ndarray, length: int = LENGTH
                       ) -> list[np.ndarray]:
    """For each segment a mask of its stretches that occur at least twice in ``data``.

    Segment i has ``counts[i]`` stretches from ``starts[i]`` on.  Kasai's algorithm runs along all
    segments at once: the prefix shared with the neighbour shrinks by one byte at most from one
    position to the next, so each step continues from the last length.  Only where the neighbour's
    next position belongs to no stretch does it start anew.
    """
    own = np.zeros(len(data), dtype=bool)
    for start, count in zip(starts, counts):
        own[start:start + count] = True
    order = suffix_order(data)
    order = order[own[order]]
    before = np.full(len(data), -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    text = np.frombuffer(data + bytes(1), dtype=np.uint8)
    repeated = np.zeros(len(data), dtype=bool)
    shared = np.zeros(len(starts), dtype=np.int64)
    for step in range(int(counts.max(initial=0))):
        lane = np.flatnonzero(counts > step)
        at = starts[lane] + step
        other = before[at]
        last = before[at - 1] if step else np.full(len(at), -1)
        goes_on = (last >= 0) & own[np.minimum(last + 1, len(data) - 1)]
        shared[lane] = np.where(goes_on, np.maximum(shared[lane] - 1, 0), 0)
        lane, at, other = (x[other >= 0] for x in (lane, at, other))
        growing = np.arange(len(lane))
        while len(growing):
            size = shared[lane[growing]]
            more = (size < length) & (text[at[growing] + np.minimum(size, length - 1)]
                                      == text[other[growing] + np.minimum(size, length - 1)])
            growing = growing[more]
            shared[lane[growing]] += 1
        same = shared[lane] >= length
        repeated[at[same]] = True
        repeated[other[same]] = True
    return [repeated[start:start + count] for start, count in zip(starts, counts)]


def _fingerprints(data: bytes, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every position on."""
    eights = _eights(data)
    count = len(data) - length + 1
    found = np.zeros(count, dtype=np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        found = _mix(found * _C1 + eights[offset:offset + count])
    return found.view(np.int64)


def _occurrences(texts: DataFrame, length: int) -> DataFrame:
    """(text_key, anchor, segment, start, size) of every segment of every text."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["text_key"], batch["text"]):
                data = (text or "").encode("utf-8", "surrogatepass")
                anchors, starts, sizes = segments(data, length)
                if len(anchors):
                    hashes = [xxhash.xxh64_intdigest(data[a:a + n]) - 2**63
                              for a, n in zip(starts.tolist(), sizes.tolist())]
                    rows.append((key, anchors, hashes, starts, sizes))
            yield pd.DataFrame(rows, columns=["text_key", "anchor", "segment", "start", "size"])

    return (texts.mapInPandas(cut, "text_key long, anchor array<long>, segment array<long>, "
                                   "start array<int>, size array<int>")
            .select("text_key", F.inline(F.arrays_zip("anchor", "segment", "start", "size"))))


def _partly_repeated(pieces: DataFrame, length: int) -> DataFrame:
    """(anchor, segment, low, high): first and last repeated stretch of segments that have one.

    ``pieces`` are (anchor, segment, shard, shards, data).  Blocks of whole (anchor, shard)
    groups are compared by one suffix array each.
    """
    columns = ["anchor", "segment", "low", "high", "stretches", "places"]

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        data = b"".join(block["data"])
        sizes = block["data"].map(len).to_numpy()
        starts = np.cumsum(sizes) - sizes
        masks = repeated_stretches(data, starts, sizes - length + 1, length)
        hashes = _fingerprints(data, length) if (block["shards"] > 1).any() else None
        rows = []
        for anchor, segment, shards, start, mask in zip(
                block["anchor"], block["segment"], block["shards"], starts, masks):
            found = np.flatnonzero(mask)
            low, high = (int(found[0]), int(found[-1])) if len(found) else (None, None)
            own = hashes[start:start + len(mask)] if shards > 1 else []
            rows.append((anchor, segment, low, high, own, np.arange(len(own))))
        return pd.DataFrame(rows, columns=columns).astype({"low": "Int64", "high": "Int64"})

    def shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for _, group in batch.groupby(["anchor", "shard"], sort=False):
                same = held and (held[-1][["anchor", "shard"]].iloc[-1]
                                 == group[["anchor", "shard"]].iloc[0]).all()
                if size > BLOCK_BYTES and not same:
                    yield compare(pd.concat(held))
                    held, size = [], 0
                held.append(group)
                size += int(group["data"].map(len).sum())
        if held:
            yield compare(pd.concat(held))

    found = checkpointed(
        pieces.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
        .mapInPandas(shard, "anchor long, segment long, low long, high long, "
                            "stretches array<long>, places array<int>"))
    # Stretches of anchors that took several shards are merged by their hashes.
    several = (found.where(F.size("stretches") > 0)
               .select("anchor", "segment", F.inline(F.arrays_zip("stretches", "places"))))
    twice = several.groupBy("anchor", "stretches").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    merged = several.join(twice, ["anchor", "stretches"]).select(
        "anchor", "segment", F.col("places").cast("long").alias("low"), F.col("places").cast("long").alias("high"))
    return (found.where("low is not null").select("anchor", "segment", "low", "high").unionByName(merged)
            .groupBy("anchor", "segment").agg(F.min("low").alias("low"), F.max("high").alias("high")))


def repeated_spans(docs: DataFrame, length: int = LENGTH, text_col: str = "text") -> DataFrame:
    """(text_key, text, spans) of the texts that hold a string repeated anywhere in ``docs``.

    ``spans`` are the (start, end) bytes of segments' repeated parts, unsorted and overlapping.
    ``text_key`` is xxhash64 of the text, which tells texts apart.
    """
    texts = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    kinds = (_occurrences(texts, length).groupBy("anchor", "segment")
             .agg(F.count("*").alias("copies"), F.min(F.struct("text_key", "start", "size")).alias("one"))
             .withColumn("kinds", F.count("*").over(Window.partitionBy("anchor")))
             .where("copies > 1 or kinds > 1"))
    kinds = checkpointed(kinds.select("anchor", "segment", "copies", "kinds", "one.*"))
    # Texts of recurring segments' first occurrences, for the shards.
    split = kinds.where("kinds > 1").withColumn("shards", F.ceil(F.col("kinds") / SHARD_SEGMENTS)).select(
        "text_key", F.struct("anchor", "segment", F.pmod(F.xxhash64("segment"), "shards").alias("shard"),
                             "shards", "start", "size").alias("cut"))
    wanted = split.groupBy("text_key").agg(F.collect_list("cut").alias("cuts"))
    data = F.encode("text", "UTF-8")
    pieces = (texts.dropDuplicates(["text_key"]).join(wanted, "text_key")
              .select(data.alias("bytes"), F.explode("cuts").alias("cut"))
              .select("cut.anchor", "cut.segment", "cut.shard", "cut.shards",
                      F.substring("bytes", F.col("cut.start") + 1, F.col("cut.size")).alias("data")))
    partly = _partly_repeated(pieces, length)
    repeated = (kinds.where("copies > 1")
                .select("anchor", "segment", F.lit(0).cast("long").alias("low"),
                        (F.col("size") - length).cast("long").alias("high"))
                .unionByName(partly).groupBy("anchor", "segment")
                .agg(F.min("low").alias("low"), F.max("high").alias("high")))
    spans = (_occurrences(texts, length).join(repeated, ["anchor", "segment"])
             .select("text_key", F.struct((F.col("start") + F.col("low")).alias("start"),
                                          (F.col("start") + F.col("high") + length).alias("end")).alias("span"))
             .groupBy("text_key").agg(F.collect_set("span").alias("spans")))
    return spans


def remove_repeated(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) per row: ``kept`` is what is left, as bytes.

    Every byte goes that lies in a string of ``length`` UTF-8 bytes which also starts anywhere
    else, in the same text or another; all copies are removed.  A null text is empty.  Rows with
    equal texts are copies of each other, whatever their ids.
    """
    spans = repeated_spans(docs, length, text_col)
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(batch["doc_id"], batch["text"], batch["spans"]):
                data, kept, at, runs = (text or "").encode("utf-8", "surrogatepass"), [], 0, 0
                ends = sorted((s["start"], s["end"]) for s in found) if found is not None else []
                for start, end in ends:
                    if start > at or not runs:
                        kept.append(data[at:start])
                        runs += 1
                    at = max(at, end)
                kept.append(data[at:])
                left = b"".join(kept)
                rows.append((doc, left, len(data), len(data) - len(left), runs))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("text_key"))
            .join(spans, "text_key", "left").select("doc_id", "text", "spans")
            .mapInPandas(cut, f"doc_id {id_type}, kept binary, n_bytes long, n_removed long, n_spans long"))


def removal_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256): what was removed, and a digest of the rest."""
    return remove_repeated(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                        F.sha2("kept", 256).alias("kept_sha256"))
