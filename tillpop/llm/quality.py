"""Document quality: repetition rules and lines that recur across a host's documents.

A line found in many different documents of one host is a menu, a notice or a footer.
Such lines are removed, and a document that loses most of its words with them is
rejected.  Copies of one document must not turn its own lines into boilerplate, so
copies and near copies count as one document.  They are told from documents that only
share a notice, even a long one, by sketches: many independent minimum hashes of their
16-byte strings, of which two texts share about as many as they share strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpop.llm.components import connected_components
from tillpop.session import checkpointed

#: A line may stand in so many different documents of a host, and in this share of them.
MAX_DOCUMENTS = 20
MAX_SHARE = 0.01
#: Minimum hashes in a sketch, one byte each.
SKETCH = 128
#: Texts are near copies if at least this share of their sketches agrees.
ALIKE = 0.75
#: Sketches are compared if they agree in one of these runs of ``BAND`` bytes.
BANDS, BAND = 16, 4
#: Documents are split into so many parts where they meet the recurring lines.
PARTS = 16
#: A document keeps its place if at least this share of its words is left.
MIN_LEFT = 0.5
MIN_WORDS = 50
MAX_REPEATED = 0.5

_SYMBOLS = "#*$%&|<>"
#: A-Z as a-z and every digit as 0.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789", b"abcdefghijklmnopqrstuvwxyz000000000")
_FACTORS = np.random.default_rng(0).integers(0, 2**31, (SKETCH, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PROFILE = ("doc_id {id}, text_key long, host string, n_words long, word_chars long, "
            "n_symbols long, n_dup_lines long, n_repeat_words long, sketch binary, "
            "lines array<long>, line_words array<int>")


def _hash(text: bytes) -> int:
    return xxhash.xxh64_intdigest(text) - 2**63


def repeated_words(codes: np.ndarray) -> int:
    """Words inside three-word runs that occur at least twice; ``codes`` number the words."""
    if len(codes) < 4:
        return 0
    codes = codes.astype(np.int64)
    kinds = int(codes.max()) + 1
    pairs = codes[:-1] * kinds + codes[1:]
    if kinds >= 1 << 21:  # number the pairs anew, so that runs fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    runs = pairs[:-1] * kinds + codes[2:]
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    repeated = np.isin(runs, twice)
    covered = np.zeros(len(codes), dtype=bool)
    for shift in range(3):
        covered[shift:shift + len(repeated)] |= repeated
    return int(covered.sum())


def sketch(data: bytes) -> bytes:
    """A byte of each of ``SKETCH`` minimum hashes of the 16-byte strings (of all if it is shorter)."""
    if len(data) < 24:
        hashes = np.array([xxhash.xxh32_intdigest(data)], dtype=np.uint32)
    else:
        found = []
        for offset in range(8):
            part = np.frombuffer(data, "<u8", count=(len(data) - offset) // 8, offset=offset)
            mixed = (part[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ part[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
            found.append((mixed ^ mixed >> np.uint64(29)) * np.uint64(0x165667B19E3779F9) >> np.uint64(32))
        hashes = np.concatenate(found).astype(np.uint32)
    least = np.full(SKETCH, 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(hashes), 4096):  # bounds the memory that a long text takes
        np.minimum(least, (_FACTORS * hashes[start:start + 4096]).min(axis=1), out=least)
    return least.astype(np.uint8).tobytes()


def _profile(text: str) -> tuple:
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    codes = pd.factorize(np.array(words, dtype=object))[0] if words else np.zeros(0, np.int64)
    plain = [b" ".join(line.split()) for line in data.translate(_PLAIN).split(b"\n")]
    with_words = [line for line, words_in in zip(data.split(b"\n"), plain) if words_in]
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")),
            sum(map(text.count, _SYMBOLS)), len(with_words) - len(set(with_words)),
            repeated_words(codes), sketch(data), [_hash(line) if line else 0 for line in plain],
            [line.count(b" ") + 1 if line else 0 for line in plain])


def profile_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      host_col: str = "source") -> DataFrame:
    """Counts, sketch and line hashes per row; far smaller than the texts.

    Words are separated by ASCII white space.  Lines are hashed with A-Z in lower case,
    every digit as 0 and white space as single spaces; a line without words has hash 0.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "sketch", "lines", "line_words"]

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([_profile(t or "") for t in batch.pop("text")], columns=names,
                                index=batch.index)
            yield pd.concat([batch, rows], axis=1)

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                        F.coalesce(F.col(host_col), F.lit("")).alias("host"),
                        F.col(text_col).alias("text"))
            .mapInPandas(profile, _PROFILE.format(id=id_type)))


def near_copies(sketches: DataFrame) -> DataFrame:
    """(node, component) of the distinct ``sketches`` (node, sketch) that have near copies.

    All sketches that agree in a band are compared with one of them, so large groups of copies
    need few comparisons, and unlike texts do not link up one by one.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch[side]), np.uint8).reshape(-1, SKETCH)
                          for side in ("sketch_a", "sketch_b"))
            yield batch.loc[(one == other).mean(axis=1) >= ALIKE, ["a", "b"]]

    bands = sketches.select("node", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.substring("sketch", i * BAND + 1, BAND)) for i in range(BANDS)))).alias("band"))
    firsts = (bands.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("last"))
              .where("a != last").select("band", "a"))
    pairs = bands.join(firsts, "band").where("node != a").select("a", F.col("node").alias("b")).distinct()
    side = lambda name: sketches.select(F.col("node").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    return connected_components(pairs.join(side("a"), "a").join(side("b"), "b")
                                .select("a", "b", "sketch_a", "sketch_b").mapInPandas(compare, "a long, b long"))


def recurring_lines(profiles: DataFrame, max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE
                    ) -> DataFrame:
    """(host, line, documents): the lines above both limits; near copies are one document.

    The share keeps short sentences that occur by chance in the many documents of a large host.
    """
    node = F.xxhash64("sketch").alias("node")
    held = (profiles.select("host", node, F.explode(F.array_distinct("lines")).alias("line"))
            .where("line != 0").distinct())
    often = held.groupBy("host", "line").count().where(F.col("count") > max_documents).drop("count")
    held = checkpointed(held.join(often, ["host", "line"]))
    sketches = checkpointed(profiles.select(node, "sketch").join(held.select("node").distinct(), "node", "left_semi")
                            .dropDuplicates(["node"]))
    placed = checkpointed(
        held.join(near_copies(sketches).withColumnRenamed("node", "copy"), F.col("node") == F.col("copy"), "left")
        .select("host", "line", "node", F.coalesce("component", "node").alias("document")))
    # Documents without any line above the limit are in no large group of copies: each counts.
    count = lambda rows, name: rows.distinct().groupBy("host").agg(F.count("*").alias(name))
    sizes = (count(profiles.select("host", node), "sketches")
             .join(count(placed.select("host", "node"), "placed"), "host")
             .join(count(placed.select("host", "document"), "different"), "host")
             .select("host", (F.col("sketches") - F.col("placed") + F.col("different")).alias("size")))
    return (placed.select("host", "line", "document").distinct()
            .groupBy("host", "line").agg(F.count("*").alias("documents"))
            .where(F.col("documents") > max_documents).join(sizes, "host")
            .where(F.col("documents") > max_share * F.col("size")).drop("size"))


def judge_documents(docs: DataFrame, **columns: str) -> DataFrame:
    """One row per row of ``docs``: its counts, the lines to remove and the verdict.

    ``cut_lines`` are 0-based positions of recurring lines.  ``base_failed`` marks fewer than
    ``MIN_WORDS`` words or more than ``MAX_REPEATED`` of them in repeated runs; ``kept`` is
    false for these and for documents that keep less than ``MIN_LEFT`` of their words.  A null
    text has no words; a null host is a host of its own.
    """
    profiles = checkpointed(profile_documents(docs, **columns))
    # A line that much of a host holds is joined in parts.
    part = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(PARTS)).cast("int").alias("part")
    recurring = recurring_lines(profiles).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    placed = profiles.select("doc_id", "text_key", "host", part, F.posexplode(
        F.arrays_zip("lines", "line_words")).alias("at", "each"))
    cuts = (placed.select("doc_id", "text_key", "host", "part", "at", F.col("each.lines").alias("line"),
                          F.col("each.line_words").alias("words"))
            .join(recurring, ["host", "line", "part"])
            .select("doc_id", "text_key", "at", "words").distinct()
            .groupBy(F.col("doc_id").alias("cut_id"), F.col("text_key").alias("cut_key"))
            .agg(F.array_sort(F.collect_list("at")).alias("cut_lines"),
                 F.sum("words").alias("cut_words")))
    lost = F.coalesce("cut_words", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (profiles.join(cuts, F.col("doc_id").eqNullSafe(F.col("cut_id"))
                          & (F.col("text_key") == F.col("cut_key")), "left")
            .select("doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", failed.alias("base_failed"),
                    (~failed & (F.col("n_words") - lost >= MIN_LEFT * F.col("n_words"))).alias("kept"),
                    F.coalesce("cut_lines", F.array().cast("array<int>")).alias("cut_lines")))


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        host_col: str = "source") -> DataFrame:
    """``docs`` without rejected documents and, in the others, without recurring lines."""
    judged = (judge_documents(docs, id_col=id_col, text_col=text_col, host_col=host_col)
              .where("kept").select(F.col("doc_id").alias("judged_id_"),
                                    F.col("text_key").alias("judged_key_"), "cut_lines")
              .withColumnRenamed("cut_lines", "cut_lines_").distinct())
    columns = docs.columns
    left = F.array_join(F.filter(F.split(text_col, "\n"),
                                 lambda _, i: ~F.array_contains("cut_lines_", i)), "\n")
    return (docs.join(judged, docs[id_col].eqNullSafe(F.col("judged_id_"))
                      & (F.xxhash64(docs[text_col]) == F.col("judged_key_")))
            .withColumn(text_col, F.when(F.size("cut_lines_") > 0, left).otherwise(F.col(text_col)))
            .select(*columns))
