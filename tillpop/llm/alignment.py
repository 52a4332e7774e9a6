"""How the tokens of two tokenizers correspond, text by text and over a whole corpus.

Places where both tokenizations end a token cut a text into groups; tokens of one group are
linked.  An index turns this round: for every pair of linked token ids it keeps a bitmap of the
documents that hold the pair.  Documents are numbered in blocks.  Within a block the bitmaps of
its documents are merged into one per pair, stored as positions where few bits are set; bit
planes beside it hold how often each document links the pair.  Bitmaps of different blocks have no
document in common, so their set bits add up to the number of documents.  The postings then carry
these numbers back to the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpop.llm.vocabulary import Vocabulary, VocabularyFile
from tillpop.session import checkpointed

#: A block ends after so many documents, or once it holds so many pairs of documents and token pairs.
BLOCK_DOCUMENTS, BLOCK_PAIRS = 16_384, 4_000_000
#: Groups with more links than this are counted by distinct ids instead of link by link.
LARGE_GROUP = 4_096
#: Texts that one vocabulary encodes before the other has its turn.
TEXTS_AT_ONCE = 256

_DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


class _Strings:
    """Many short byte strings, to be joined in any order without a step for each."""

    def __init__(self, strings: list[bytes]) -> None:
        self.lengths = np.array([len(string) for string in strings])
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._content = np.frombuffer(b"".join(strings), np.uint8)

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        """The bytes of the strings with these numbers, one string after the other."""
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        shift = self._starts[numbers] - ends + lengths
        return self._content[np.arange(ends[-1] if len(ends) else 0) + np.repeat(shift, lengths)]


class TokenAligner:
    """Links the tokens that two vocabularies give for the same text.

    Both see a space before the text: ``second`` puts it there itself.
    """

    def __init__(self, first: Vocabulary, second: Vocabulary) -> None:
        self._sides = first, second
        self._tokens = [_Strings(side.token_bytes) for side in self._sides]
        # Every id as text with what parts it from the next one: within and at the end of its group.
        sizes = [len(side.token_bytes) for side in self._sides]
        self._written = _Strings([b"%d%s" % (i, end) for size, ends in zip(sizes, ((b",", b"|"), (b",", b";")))
                                  for end in ends for i in range(size)])
        self._sizes = sizes

    def align_all(self, texts: list[str | None]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
        """:meth:`align` for every text.  Each vocabulary stays in the processor's cache for a while."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts[at:at + TEXTS_AT_ONCE]
            first = [self._sides[0].encode(" " + text) if text else None for text in some]
            second = [self._sides[1].encode(text) if text else None for text in some]
            yield from map(self.align, some, first, second)

    def align(self, text: str | None, first: np.ndarray, second: np.ndarray
              ) -> tuple[tuple, np.ndarray, np.ndarray]:
        """((n_a, n_b, n_groups, n_links, digest of the groups), linked pairs, links of each pair).

        A pair is ``first id * size of the second vocabulary + second id``.  Texts that a
        vocabulary cannot give back byte by byte have no tokens.
        """
        none = np.zeros(0, np.int64)
        if not text:
            return (0, 0, 0, 0, ""), none, none
        ids = [first.astype(np.int64), second.astype(np.int64)]
        content = (" " + text).encode()
        if any(tokens.joined(own).tobytes() != content for tokens, own in zip(self._tokens, ids)):
            return (0, 0, 0, 0, ""), none, none
        ends = [np.cumsum(tokens.lengths[own]) for tokens, own in zip(self._tokens, ids)]
        seen = np.zeros((2, len(content) + 1), dtype=bool)
        for side in range(2):
            seen[side, ends[side]] = True
        shared = seen.all(axis=0)
        closing = [shared[end] for end in ends]  # tokens that end a group
        n_groups = int(closing[0].sum())
        groups = [np.cumsum(last) - last for last in closing]
        sizes = [np.bincount(group, minlength=n_groups) for group in groups]
        pairs, links = self._linked(ids, groups, sizes)
        return ((len(ids[0]), len(ids[1]), n_groups, int((sizes[0] * sizes[1]).sum()),
                 self._digest(ids, groups, closing, sizes)), pairs, links)

    def _linked(self, ids: list, groups: list, sizes: list) -> tuple[np.ndarray, np.ndarray]:
        a, b = ids
        starts = [np.cumsum(size) - size for size in sizes]
        large = sizes[0] * sizes[1] > LARGE_GROUP
        partners = np.where(large, 0, sizes[1])[groups[0]]  # of each token of the first side
        behind = np.cumsum(partners) - partners
        partner = np.arange(partners.sum()) + np.repeat(starts[1][groups[0]] - behind, partners)
        base = self._sizes[1]
        pairs, links = np.unique(np.repeat(a, partners) * base + b[partner], return_counts=True)
        if not large.any():
            return pairs, links
        more = [(pairs, links)]
        for group in np.flatnonzero(large):
            (one, n_one), (other, n_other) = (
                np.unique(own[start[group]:start[group] + size[group]], return_counts=True)
                for own, start, size in zip(ids, starts, sizes))
            more.append((np.add.outer(one * base, other).ravel(), np.multiply.outer(n_one, n_other).ravel()))
        pairs, at = np.unique(np.concatenate([p for p, _ in more]), return_inverse=True)
        links = np.zeros(len(pairs), np.int64)
        np.add.at(links, at, np.concatenate([n for _, n in more]))
        return pairs, links

    def _digest(self, ids: list, groups: list, closing: list, sizes: list) -> str:
        """Of ``a1,a2|b1;a3|b2,b3``: the ids of every group, in order."""
        written = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        behind = [np.cumsum(size) for size in sizes]
        # Before a token stand those of its own side and the other side's groups up to here.
        written[np.arange(len(ids[0])) + (behind[1] - sizes[1])[groups[0]]] = ids[0] + self._sizes[0] * closing[0]
        written[np.arange(len(ids[1])) + behind[0][groups[1]]] = (
            2 * self._sizes[0] + ids[1] + self._sizes[1] * closing[1])
        return hashlib.sha256(self._written.joined(written)[:-1]).hexdigest()


def pack_postings(places: np.ndarray, links: np.ndarray) -> tuple[int, bytes, bytes]:
    """(number of documents, their bitmap, planes) from ascending places within a block.

    Plane k holds bit k of the links of each document of the bitmap; without planes all are 1.
    """
    if 16 * len(places) <= BLOCK_DOCUMENTS:
        documents = places.astype("<u2").tobytes()
    else:
        bits = np.zeros(BLOCK_DOCUMENTS, dtype=bool)
        bits[places] = True
        documents = np.packbits(bits).tobytes()
    most = int(links.max())
    planes = b"" if most == 1 else np.packbits(
        (links >> np.arange(most.bit_length())[:, None]) & 1, axis=1).astype(np.uint8).tobytes()
    return len(places), documents, planes


def unpack_postings(n_docs: int, documents: bytes, planes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(places, links) of :func:`pack_postings`."""
    if 16 * n_docs <= BLOCK_DOCUMENTS:
        places = np.frombuffer(documents, "<u2")
    else:
        places = np.flatnonzero(np.unpackbits(np.frombuffer(documents, np.uint8)))
    if not planes:
        return places, np.ones(n_docs, np.int64)
    bits = np.unpackbits(np.frombuffer(planes, np.uint8).reshape(-1, -(-n_docs // 8)), axis=1, count=n_docs)
    return places, (bits.astype(np.int64) << np.arange(len(bits))[:, None]).sum(axis=0)


def _merged_bitmaps(block: int, pairs: list[np.ndarray], links: list[np.ndarray]) -> pd.DataFrame:
    """One row per pair of a block, from the pairs and links of its documents in order."""
    places = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
    all_pairs, all_links = np.concatenate(pairs), np.concatenate(links)
    order = np.argsort(all_pairs, kind="stable")
    all_pairs, all_links, places = all_pairs[order], all_links[order], places[order]
    found, starts = np.unique(all_pairs, return_index=True)
    edges = [*starts.tolist(), len(all_pairs)]
    rows = [pack_postings(places[i:j], all_links[i:j]) for i, j in zip(edges, edges[1:])]
    return pd.DataFrame(rows, columns=["n_docs", "documents", "planes"]).assign(block=block, pair=found)


def _scores(postings: pd.DataFrame, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """(sum of the counts of all links, links that are best) of every document of a block."""
    sums, best = np.zeros(n_docs, np.int64), np.zeros(n_docs, np.int64)
    single = (postings["planes"].str.len() == 0) & (16 * postings["n_docs"] <= BLOCK_DOCUMENTS)
    if single.any():  # positions of documents that link the pair once each
        few = postings[single]
        places = np.frombuffer(b"".join(few["documents"]), "<u2")
        np.add.at(sums, places, np.repeat(few["count"].to_numpy(), few["n_docs"]))
        np.add.at(best, places, np.repeat(few["is_best"].to_numpy().astype(np.int64), few["n_docs"]))
    rest = postings[~single]
    for size, documents, planes, count, is_best in zip(
            *(rest[name] for name in ("n_docs", "documents", "planes", "count", "is_best"))):
        places, links = unpack_postings(size, documents, planes)
        sums[places] += links * count
        if is_best:
            best[places] += links
    return sums, best


def align_tokenizers(docs: DataFrame, first_file: str, second_file: str,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Links between the tokens of two vocabulary files, one row per row of ``docs``.

    ``first_file`` is a byte-level ``.json`` file and ``second_file`` a ``.model`` file.  Returns
    doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links to the partner that most
    documents link with the same first id, ties included), count_sum (over all links: how many
    documents link their pair) and groups_sha256.  Null and empty texts, and those that a vocabulary
    cannot give back, have no tokens: zeros and ''.  Repeated rows count as documents of their own;
    other columns are ignored.
    """
    files = [VocabularyFile(docs.sparkSession, path, plain_specials=True) for path in (first_file, second_file)]
    id_type = docs.schema[id_col].dataType.simpleString()
    second_size = len(files[1].load().token_bytes)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows of two kinds: documents with their place in a block, and the postings of blocks."""
        aligner = TokenAligner(*(file.load() for file in files))
        block, rows, pairs, links, held = TaskContext.get().partitionId() << 32, [], [], [], 0
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

        def close() -> Iterator[pd.DataFrame]:
            yield pd.DataFrame(rows, columns=names).assign(
                block=block, place=np.arange(len(rows)), pair=None, n_docs=None, documents=None, planes=None)
            if held:
                yield _merged_bitmaps(block, pairs, links).assign(place=None, **dict.fromkeys(names))

        for batch in batches:
            for doc, (counted, found, times) in zip(batch["doc_id"], aligner.align_all(batch["text"].tolist())):
                rows.append((doc, *counted))
                pairs.append(found)
                links.append(times)
                held += len(found)
                if len(rows) == BLOCK_DOCUMENTS or held >= BLOCK_PAIRS:
                    yield from close()
                    block, rows, pairs, links, held = block + 1, [], [], [], 0
        if rows:
            yield from close()

    indexed = checkpointed(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .mapInPandas(index, f"block long, place int, doc_id {id_type}, {_DOCUMENT}, "
                            "pair long, n_docs long, documents binary, planes binary"))
    postings = indexed.where("pair is not null").select("block", "pair", "n_docs", "documents", "planes")
    first_id = F.floor(F.col("pair") / F.lit(second_size))
    counts = (postings.groupBy("pair").agg(F.sum("n_docs").alias("count"))
              .withColumn("is_best", F.col("count") == F.max("count").over(Window.partitionBy(first_id))))

    def score(documents: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        documents = documents.sort_values("place")
        sums, best = _scores(postings, len(documents))
        return documents.assign(n_best=best, count_sum=sums)[result]

    result = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    documents = indexed.where("pair is null").select("block", "place", "doc_id", "n_a", "n_b", "n_groups",
                                                     "n_links", "groups_sha256")
    counted = postings.join(counts, "pair").drop("pair").withColumnRenamed("block", "of_block")
    return (documents.groupBy("block").cogroup(counted.groupBy("of_block"))
            .applyInPandas(score, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, "
                                  "n_best long, count_sum long, groups_sha256 string"))
