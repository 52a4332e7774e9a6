"""Token counts of documents of any length.

A huge document is encoded in chunks that overlap.  Near its edges a chunk may be split into
other tokens than the whole text, so two neighbours are spliced where both have a token end and
where the vocabulary can never join what stands on both sides.  On both sides of such a place the
tokens are those of the whole text.  Documents with a seam that has no such place are encoded
again with wider overlaps, at last in one chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpop.llm.vocabulary import Vocabulary, VocabularyFile
from tillpop.session import checkpointed

#: Characters of a chunk without its overlap, and of the overlap with the next chunk.
CHUNK, OVERLAP = 32_768, 512
#: Overlaps grow by this factor where neighbours cannot be spliced.
WIDER = 8

_PIECE = "text_key string, start long, piece string, opens boolean, closes boolean"
_COUNTED = "text_key string, start long, n_tokens long, head map<int,long>, tail map<int,long>"


def _slices(text_key: str, text: str, chunk: int, overlap: int) -> Iterator[tuple]:
    starts = range(0, max(len(text) - overlap, 1), chunk)
    for start in starts:
        yield text_key, start, text[start:start + chunk + overlap], start == 0, start == starts[-1]


def _places(shared: str, first_byte: int, ends: np.ndarray, vocabulary: Vocabulary) -> dict[int, int]:
    """Where neighbours may be spliced: byte offset within ``shared`` -> tokens before it."""
    places, offset, last = {}, 0, 0
    for found in vocabulary.breaks.finditer(shared):
        offset += len(shared[last:found.start()].encode())
        last = found.start()
        before = int(np.searchsorted(ends, first_byte + offset, side="right"))
        if before and ends[before - 1] == first_byte + offset:
            places[offset] = before
    return places


def _count_chunk(piece: str, opens: bool, closes: bool, overlap: int, vocabulary: Vocabulary) -> tuple:
    """(tokens, head, tail): tokens before the places of the head, and behind those of the tail."""
    ids = vocabulary.encode(piece)
    ends = np.cumsum([len(vocabulary.token_bytes[i]) for i in ids.tolist()], dtype=np.int64)
    added = int(ends[-1]) - len(piece.encode()) if len(ends) else 0  # a space put before the text
    ends -= added
    head = {} if opens else _places(piece[:overlap], 0, ends, vocabulary)
    tail = {}
    if not closes:
        core = piece[:len(piece) - overlap]
        tail = {place: len(ids) - before for place, before in
                _places(piece[len(core):], len(core.encode()), ends, vocabulary).items()}
    return len(ids), head, tail


def _spliced_counts(texts: DataFrame, vocabulary: VocabularyFile, chunk: int, overlap: int) -> DataFrame:
    """(text_key, n_tokens) of long texts; n_tokens is null where neighbours cannot be spliced."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text_key, text in zip(batch["text_key"], batch["text"]):
                yield pd.DataFrame(_slices(text_key, text, chunk, overlap),
                                   columns=["text_key", "start", "piece", "opens", "closes"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = vocabulary.load()
        for batch in batches:
            counted = [_count_chunk(piece, opens, closes, overlap, encoder)
                       for piece, opens, closes in zip(batch["piece"], batch["opens"], batch["closes"])]
            yield pd.DataFrame({"text_key": batch["text_key"], "start": batch["start"],
                                **dict(zip(("n_tokens", "head", "tail"), map(list, zip(*counted))))})

    # Chunks of one document go to many tasks; those of equal documents are counted once.
    pieces = texts.mapInPandas(cut, _PIECE).dropDuplicates(["text_key", "start"])
    before = F.lag("tail").over(Window.partitionBy("text_key").orderBy("start"))
    place = F.array_min(F.array_intersect(F.map_keys("before"), F.map_keys("head")))
    # Both neighbours counted the tokens of their overlap: one those behind the place, one those before.
    twice = F.element_at("before", F.col("place")) + F.element_at("head", F.col("place"))
    own = F.when(F.col("start") == 0, F.col("n_tokens")).otherwise(F.col("n_tokens") - twice)
    return (pieces.mapInPandas(count, _COUNTED)
            .withColumn("before", before).withColumn("place", place).withColumn("own", own)
            .groupBy("text_key")
            .agg(F.when(F.count("own") == F.count("*"), F.sum("own")).alias("n_tokens")))


def count_tokens(docs: DataFrame, vocabulary_file: str, chunk: int = CHUNK, overlap: int = OVERLAP,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) per row of ``docs``.

    ``vocabulary_file`` is a byte-level ``.json`` or a ``.model`` file.  Counts are those of the
    whole text without begin and end tokens; special tokens inside a text count as one.  A null
    text is empty and has no tokens.  Repeated rows stay, null ids too; other columns are ignored.
    """
    vocabulary = VocabularyFile(docs.sparkSession, vocabulary_file)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    measured = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_long = F.char_length("text") > chunk

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = vocabulary.load()
        for batch in batches:
            yield batch.map(lambda text: len(encoder.encode(text))).astype("int64")

    short = measured.where(~is_long).select("doc_id", "n_bytes", count("text").alias("n_tokens"))
    long = measured.where(is_long).withColumn("text_key", F.md5("text"))
    counts = left = None
    while left is None or not left.isEmpty():
        todo = long if left is None else long.join(left, "text_key", "left_semi")
        found = checkpointed(_spliced_counts(todo.select("text_key", "text"), vocabulary, chunk, overlap))
        left = found.where("n_tokens is null")
        done = found.where("n_tokens is not null")
        counts = done if counts is None else counts.unionByName(done)
        overlap *= WIDER
        chunk = max(chunk, overlap)
    return short.unionByName(long.select("doc_id", "n_bytes", "text_key").join(counts, "text_key")
                             .select("doc_id", "n_bytes", "n_tokens"))
