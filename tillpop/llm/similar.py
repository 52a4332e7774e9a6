"""Exact similarity join of documents by PartEnum signatures.

A document is its set of distinct word n-grams.  Two documents link when the Jaccard
similarity of their sets reaches a threshold, which bounds the number of n-grams that only
one of them has.  PartEnum hashes all possible n-grams into partitions and each of these into
a few cells.  Within the bound some partition differs in at most one cell, so leaving out each
cell in turn gives one signature that both documents share.  Bands of set sizes keep the bound
tight: only sets of one band or of neighbouring bands can link.

Documents that share signatures are candidates.  Their links are then verified on the texts,
first against few members of each candidate group and against more only where the group is
still in several components, so large groups of copies need about one comparison each.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpop.llm.components import connected_components
from tillpop.session import checkpointed

#: Cells of each partition; one of them may differ.  More cells tell sets apart better but cost
#: more signatures.
CELLS = 2
#: Signatures are made and compared in so many shares, so that only one of them is on disk at a time:
#: those of even and of odd bands, parted by the cells they keep.
SHARES = 2 * CELLS
#: Signatures end in so many zero bits, which shuffle files store for next to nothing.
SPARE_BITS = 16
#: Up to so many candidates or pairs (some 40 MB) are sent to the texts; beyond, texts are shuffled.
SENT_ROWS = 500_000
#: Of so many partitions one may be too sparse to tell documents apart.
SPARSE = 64

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_C1, _C2, _C3 = (np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _C2
    return (values ^ (values >> np.uint64(29))) * _C3


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for a few hundred of them much faster than numpy's own."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingles(text: str | None, words_each: int) -> np.ndarray:
    """Hashes of the distinct word n-grams, sorted; a shorter text is one n-gram.

    A-Z count as a-z; words are parted by ASCII white space.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if len(words) < words_each:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    count = len(words) - words_each + 1
    runs = np.zeros(count, dtype=np.uint64)
    for i in range(words_each):
        runs = _mix(runs * _C1 + hashes[i:i + count])
    return _distinct(runs)


def _set_key(grams: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(grams.tobytes()) - 2**63


@lru_cache(maxsize=None)
def band_start(band: int, percent: int) -> int:
    """Smallest set size of a band; a size and ``percent`` of it are at most one band apart."""
    return 1 if band == 0 else band_start(band - 1, percent) * 100 // percent + 1


def _band(size: int, percent: int) -> int:
    band = 0
    while band_start(band + 1, percent) <= size:
        band += 1
    return band


def _most_different(band: int, percent: int) -> int:
    """So many n-grams at most may stand in one of two linked sets of up to this band only."""
    return 2 * (band_start(band + 1, percent) - 1) * (100 - percent) // (100 + percent)


def parities(grams: np.ndarray, bits: int) -> list[int]:
    """One bit for each of so many shares of all n-grams: is their number odd in this set?

    An n-gram that stands in one of two sets only changes one bit, so sets differ in at
    least as many n-grams as in bits.
    """
    odd = np.bincount((_mix(grams + _C2) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


@lru_cache(maxsize=64)
def _place_codes(partitions: int, kept: int, band: int) -> np.ndarray:
    """What sets the signatures of different partitions, kept cells and bands apart."""
    place = np.arange(partitions, dtype=np.uint64) * np.uint64(CELLS) + np.uint64(kept)
    return _mix(place * _C1 + np.uint64(band))


def signatures(grams: np.ndarray, percent: int, share: int | None = None) -> np.ndarray:
    """PartEnum signatures; sets of at least ``percent`` similarity share one, equal sets aside.

    With ``share`` only those of one of the ``SHARES``; equal signatures are of the same share.
    """
    found = []
    wanted = lambda band, place: share in (None, band % 2 * CELLS + place)
    own = _band(len(grams), percent)
    places, weights = _mix(grams ^ _C1) >> np.uint64(20), _mix(grams + _C3)
    for band in (own, own + 1):  # with sets of its own size and smaller; with larger ones
        most = _most_different(band, percent)
        if not most or not any(wanted(band, place) for place in range(CELLS)):
            continue
        partitions = most // 2 + 1
        spare = partitions // SPARSE
        partitions += spare
        cells = (places % np.uint64(partitions * CELLS)).astype(np.int64)
        sums = np.zeros(partitions * CELLS, dtype=np.uint64)
        np.add.at(sums, cells, weights)
        filled = np.zeros(partitions * CELLS, dtype=bool)
        filled[cells] = True
        sums, filled = sums.reshape(-1, CELLS), filled.reshape(-1, CELLS)
        sparse = np.zeros(partitions, dtype=bool)
        for place, kept in enumerate(combinations(range(CELLS), CELLS - 1)):
            some = filled[:, kept].any(axis=1)
            sparse |= ~some
            if wanted(band, place):
                found.append(_mix(sums[:, kept].sum(axis=1, dtype=np.uint64)
                                  + _place_codes(partitions, sum(kept), band))[some])
        if sparse.sum() > spare and wanted(band, 0):
            # Two such sets might agree on empty cells alone.  They also share one of their
            # smallest n-grams: this many must hold one of those that both have.
            prefix = len(grams) - -(-len(grams) * percent // 100) + 1
            found.append(_mix(grams[:prefix] + np.uint64(band * int(_C2) % 2**64)))
    if not found:
        return np.zeros(0, np.uint64)
    return _distinct(np.concatenate(found) >> np.uint64(SPARE_BITS)) << np.uint64(SPARE_BITS)


#: What tells most unlike sets apart without their n-grams: their size and a few words of parities.
_TRAITS = "struct<size:int,p0:bigint,p1:bigint,p2:bigint,p3:bigint>"
#: More parities, which large sets need, for sets up to this band and up to the next.
_MARKS = "struct<band:int,own:array<bigint>,next:array<bigint>>"


def _traits(grams: np.ndarray) -> dict:
    return dict(zip(("size", "p0", "p1", "p2", "p3"), (len(grams), *parities(grams, 256))))


def _marks(grams: np.ndarray, percent: int) -> dict:
    band = _band(len(grams), percent) if len(grams) else 0
    own, following = (parities(grams, 64 * (_most_different(b, percent) // 8 + 1)) for b in (band, band + 1))
    return {"band": band, "own": own, "next": following}


def _candidate_groups(texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """(grp, members, key): sets that share a signature; groups with the same members occur once.

    Signatures take several times the room of the texts, so they are compared share by share.
    """
    shares = []
    for share in range(SHARES):
        shares.append(checkpointed(_groups_of_share(texts, words_each, percent, share)))
        _free_shuffles(texts.sparkSession)
    return reduce(DataFrame.unionByName, shares).distinct()


def _groups_of_share(texts: DataFrame, words_each: int, percent: int, share: int) -> DataFrame:
    """The candidate groups that the signatures of one share make."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {}
            for text in batch["text"]:
                grams = shingles(text, words_each)
                if len(grams) and (key := _set_key(grams)) not in rows:
                    rows[key] = signatures(grams, percent, share).astype(np.int64)
            yield pd.DataFrame({"key": pd.Series(list(rows), dtype="int64"),
                                "signatures": pd.Series(list(rows.values()), dtype=object)})

    same = Window.partitionBy("signature")
    members = (texts.select("text").mapInPandas(sign, "key long, signatures array<long>")
               .select("key", F.explode("signatures").alias("signature"))
               .withColumn("others", F.min("key").over(same) != F.max("key").over(same))
               .where("others").select("signature", "key").distinct())
    return (members.withColumn("members", F.count("*").over(same))
            .withColumn("grp", F.xxhash64(F.bit_xor(F.xxhash64("key")).over(same), "members"))
            .select("grp", "members", "key").distinct())


def _sent(rows: DataFrame) -> DataFrame:
    """Checkpointed ``rows``, marked to be sent to the other side of a join if they are few."""
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def _free_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished, checkpointed work removed from all disks now.

    Spark removes them once its driver collects their owners as garbage, which may take half an hour.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _verified(pairs: DataFrame, texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose texts reach the similarity.

    The text of ``b`` moves to that of ``a``; no other texts are shuffled.
    """
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key, last = None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
                if a != last_key:
                    last_key, last = a, shingles(text_a, words_each)
                other = shingles(text_b, words_each)
                both = len(np.intersect1d(last, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(last) + len(other) - both))
            yield batch.loc[keep, ["a", "b"]]

    pairs = _sent(pairs)
    side = lambda name: texts.select(F.col("key").alias(name), F.col("text").alias(f"text_{name}"))
    firsts = side("a").join(pairs, "a", "left_semi")
    return (side("b").join(pairs, "b").join(firsts, "a").select("a", "b", "text_a", "text_b")
            .mapInPandas(verify, "a long, b long"))


def _within(differ: Column, one: str, other: str, percent: int) -> Column:
    """Whether sets that differ in so many n-grams can reach the similarity, by their sizes."""
    sizes = [F.col(f"{side}.size") for side in (one, other)]
    return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            & (differ * (100 + percent) <= (sizes[0] + sizes[1]) * (100 - percent)))


def _may_link(one: str, other: str, percent: int) -> Column:
    """False only for pairs that cannot reach the similarity, by their traits."""
    differ = sum(F.bit_count(F.col(f"{one}.{word}").bitwiseXOR(F.col(f"{other}.{word}")))
                 for word in ("p0", "p1", "p2", "p3"))
    return _within(differ, one, other, percent)


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that may link by all their parities."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("key").alias(side), F.col("traits").alias(f"traits_{side}"),
                                       F.col("marks").alias(f"marks_{side}")), side)
    band = F.greatest("marks_a.band", "marks_b.band")
    bits = lambda side: F.when(F.col(f"{side}.band") == band, F.col(f"{side}.own")).otherwise(F.col(f"{side}.next"))
    differ = F.aggregate(F.zip_with(bits("marks_a"), bits("marks_b"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, n: total + n)
    return pairs.where(_within(differ, "traits_a", "traits_b", percent)).select("a", "b")


def _link_groups(groups: DataFrame, sets: DataFrame, texts: DataFrame, words_each: int, percent: int
                 ) -> DataFrame:
    """(node, component) over the keys of all groups that have a link.

    ``sets`` has (key, traits, marks) and ``texts`` (key, text) of every key.
    """
    spark = groups.sparkSession
    tried = links = spark.createDataFrame([], "a long, b long")
    parts = spark.createDataFrame([], "node long, component long")
    traits = lambda side: sets.select(F.col("key").alias(side), F.col("traits").alias(f"traits_{side}"))
    largest = groups.agg(F.max("members")).first()[0] or 0
    tried_pivots, pivots, group = 0, 1, Window.partitionBy("grp")
    while largest > tried_pivots + 1:  # smaller groups had all their members compared
        placed = (groups.where(F.col("members") > tried_pivots + 1).join(parts, groups["key"] == parts["node"], "left")
                  .withColumn("part", F.coalesce("component", "key"))
                  .withColumn("apart", F.min("part").over(group) != F.max("part").over(group))
                  .where("apart").select("grp", "key", "part"))
        chosen = (placed.withColumn("rank", F.row_number().over(group.orderBy("key")))
                  .where(F.col("rank") <= pivots)
                  .select("grp", F.col("key").alias("pivot"), F.col("part").alias("pivot_part")))
        # Unlike members of a large group are told apart within the join, before they become rows.
        pairs = checkpointed(
            placed.join(traits("key"), "key").join(chosen.join(traits("pivot"), "pivot"), "grp")
            .where((F.col("part") != F.col("pivot_part")) & _may_link("traits_key", "traits_pivot", percent))
            .select(F.least("key", "pivot").alias("a"), F.greatest("key", "pivot").alias("b"))
            .distinct().join(tried, ["a", "b"], "left_anti"))
        del placed, chosen
        _free_shuffles(spark)
        tried = tried.unionByName(pairs)
        likely = checkpointed(_likely(pairs, sets, percent))
        if not likely.isEmpty():
            links = checkpointed(links.unionByName(_verified(likely, texts, words_each, percent)))
            parts = connected_components(links)
            _free_shuffles(spark)
        tried_pivots, pivots = pivots, 16 * pivots
    return parts


def _placed(docs: DataFrame, words_each: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text_key, n_shingles, part) per row of ``docs``; rows that links join share ``part``.

    So do all texts without words, though they have no links.
    """
    _free_shuffles(docs.sparkSession)  # of whatever made ``docs``
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                        F.col(text_col).alias("text"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, words_each) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"],
                                "n_shingles": [len(s) for s in sets],
                                "key": [_set_key(s) for s in sets],
                                "traits": [_traits(s) for s in sets], "marks": [_marks(s, percent) for s in sets]})

    id_type = docs.schema[id_col].dataType.simpleString()
    known = checkpointed(texts.mapInPandas(
        measure, f"doc_id {id_type}, text_key long, n_shingles long, key long, traits {_TRAITS}, marks {_MARKS}"))
    groups = checkpointed(_candidate_groups(texts, words_each, percent))
    _free_shuffles(docs.sparkSession)
    wanted = checkpointed(known.join(groups.select("key").distinct(), "key")
                          .groupBy("key", "doc_id", "text_key")
                          .agg(F.first("traits").alias("traits"), F.first("marks").alias("marks"), F.count("*").alias("rows"))
                          .groupBy("key").agg(F.min_by(F.struct("doc_id", "text_key", "traits", "marks", "rows"),
                                                       F.struct("doc_id", "text_key")).alias("one"))
                          .select("key", "one.*"))
    ones = _sent(wanted.select("key", F.col("doc_id").alias("one_id"), F.col("text_key").alias("one_text")))
    candidates = texts.join(ones, F.col("doc_id").eqNullSafe(F.col("one_id"))
                            & (F.col("text_key") == F.col("one_text")))
    if not wanted.where("rows > 1").isEmpty():  # the whole row occurs again
        candidates = candidates.dropDuplicates(["key"])
    parts = _link_groups(groups, wanted.select("key", "traits", "marks"),
                         checkpointed(candidates.select("key", "text")), words_each, percent)
    return (known.join(parts, known["key"] == parts["node"], "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("component", "key").alias("part")))


def similar_documents(docs: DataFrame, words_each: int = 5, percent: int = 80,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs``.

    Documents link when 100 * common n-grams >= ``percent`` * all n-grams of both;
    ``component_id`` is the smallest id that links lead to, its own included.  Texts without
    words have no n-grams and no links.  Repeated rows stay and share their component.  Sets
    are told apart by 64-bit hashes.
    """
    placed = _placed(docs, words_each, percent, id_col, text_col)
    least = (placed.where("n_shingles > 0").groupBy("part")
             .agg(F.min("doc_id").alias("component_id")))
    return (placed.join(least, "part", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_of_similar(docs: DataFrame, words_each: int = 5, percent: int = 80,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest id.

    Rows without an id come last, and of different texts with one id the one with the smallest
    hash comes first.  Texts without words have no component; of equal ones with one id a single
    row stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    texts = (_placed(docs, words_each, percent, id_col, text_col)
             .groupBy("part", "doc_id", "text_key", (F.col("n_shingles") > 0).alias("has_words"))
             .agg(F.count("*").alias("rows")).withColumn("row", row))
    first = (texts.where("has_words").groupBy(F.col("part").alias("first_of"))
             .agg(F.min("row").alias("first")))
    marked = checkpointed(
        texts.join(first, F.col("has_words") & (F.col("part") == F.col("first_of")), "left")
        .select(F.col("doc_id").alias("marked_id_"), F.col("text_key").alias("marked_key_"),
                (F.col("has_words") & (F.col("row") != F.col("first"))).alias("dropped"), "rows")
        .where("dropped or rows > 1"))
    same = (docs[id_col].eqNullSafe(F.col("marked_id_"))
            & (F.xxhash64(docs[text_col]) == F.col("marked_key_")))
    kept = docs.join(_sent(marked), same, "left_anti")
    repeated = marked.where("not dropped")
    if not repeated.isEmpty():
        kept = kept.unionByName(docs.join(_sent(repeated), same, "left_semi").dropDuplicates([id_col, text_col]))
    return kept
