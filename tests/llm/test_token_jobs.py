"""Token counts, token alignment and spelling variants against plain versions of the same."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillpop.llm import alignment, spelling
from tillpop.llm.token_counts import count_tokens

WORDS = "the a it's we'll Haus über naïve 12345 3.14 !!! <|endoftext|> <|end 漢字仮名 émile \t \n\n x=y;".split(" ")


@pytest.fixture(scope="module")
def vocabularies():
    return {name: os.path.join(os.environ["TOKENIZER_DIR"], name)
            for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")}


def _long_text(rng, words):
    return "".join(rng.choice(WORDS) + rng.choice(["", " ", " ", "  ", "\n"]) for _ in range(words))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_chunks_count_like_the_whole_text(spark, vocabularies, name):
    rng = random.Random(name)
    texts = ["", None, " ", "a", "<|endoftext|>" * 40, "b" * 3000, " " * 3000, "漢" * 900 + "。" + "字" * 900,
             *(_long_text(rng, n) for n in (3, 60, 400, 400, 3000))]
    rows = [(i if i != 3 else None, text) for i, text in enumerate(texts)] + [(12, texts[12])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("clash"))
    path = vocabularies[name]
    if path.endswith("json"):
        library = Tokenizer.from_file(path)
        count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    else:
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda text: len(library.encode(text))
    want = Counter((i, len((text or "").encode()), count(text or "")) for i, text in rows)
    assert Counter(map(tuple, count_tokens(docs, path, chunk=150, overlap=30).collect())) == want
    assert Counter(map(tuple, count_tokens(docs, path).collect())) == want
    assert count_tokens(docs.limit(0), path).count() == 0


def _plain_alignment(texts, first, second):
    """Links by comparing all token pairs of a text, one by one."""
    library = Tokenizer.from_file(first)
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=second)
    found = []
    for text in texts:
        if not text:
            found.append((0, 0, [], []))
            continue
        encoded = library.encode(" " + text, add_special_tokens=False)
        # The bytes of a prefix of tokens, as the library decodes them, tell where each token ends.
        chars = {c: b for b, c in enumerate(_byte_level_alphabet())}
        a = [(i, len(bytes(chars[c] for c in token))) for i, token in zip(encoded.ids, encoded.tokens)]
        b = [(i, 1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()))
             for i in pieces.encode(text)]
        if sum(n for _, n in a) != sum(n for _, n in b):
            found.append((0, 0, [], []))
            continue
        groups, open_a, open_b, at_a, at_b = [], [], [], 0, 0
        a, b = a[::-1], b[::-1]
        while a or b:
            if at_a <= at_b:
                i, n = a.pop()
                open_a.append(i)
                at_a += n
            else:
                i, n = b.pop()
                open_b.append(i)
                at_b += n
            if at_a == at_b:
                groups.append((open_a, open_b))
                open_a, open_b = [], []
        links = [(i, j) for one, other in groups for i in one for j in other]
        found.append((encoded.ids, pieces.encode(text), groups, links))
    return found


def _byte_level_alphabet():
    """The characters of bytes 0 to 255, by asking the library."""
    from tokenizers import pre_tokenizers
    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    two = [level.pre_tokenize_str(chr(c))[0][0] for c in range(0x80, 0x800)]
    one = [level.pre_tokenize_str(chr(c))[0][0] for c in range(0x80)]
    known = dict(enumerate(one))
    for code, text in zip(range(0x80, 0x800), two):
        known |= dict(zip(chr(code).encode(), text))
    known |= dict(zip("漢".encode(), level.pre_tokenize_str("漢")[0][0]))
    for code in (0x800, 0x1000, 0x2000, 0x3000, 0x4000, 0x5000, 0x6000, 0x7000, 0x8000, 0x9000, 0xA000, 0xB000,
                 0xC000, 0xD000, 0xE000, 0xF000, 0x10000, 0x40000, 0x80000, 0xC0000, 0x100000):
        known |= dict(zip(chr(code).encode(), level.pre_tokenize_str(chr(code))[0][0]))
    return [known.get(b) for b in range(256)]


def test_alignment_against_plain_links(spark, vocabularies):
    first, second = vocabularies.values()
    rng = random.Random(3)
    texts = [None, "", " ", "x", "<|endoftext|> <s> </s>", "a▁b", "=" * 500, " " * 200, "漢字 \U0001f600\U0001f600",
             *(_long_text(rng, n) for n in (2, 5, 40, 40, 300))]
    texts += [texts[-2], texts[-2]]
    docs = spark.createDataFrame([(i if i != 9 else None, t) for i, t in enumerate(texts)],
                                 "doc_id long, text string").withColumn("block", F.lit("clash"))
    plain = _plain_alignment(texts, first, second)
    plain[5] = (0, 0, [], [])  # a word mark in the text reads back as a space
    count = Counter(pair for *_, links in plain for pair in set(links))
    highest = defaultdict(int)
    for (i, _), n in count.items():
        highest[i] = max(highest[i], n)
    want = Counter()
    for doc, (a, b, groups, links) in enumerate(plain):
        digest = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        want[(doc if doc != 9 else None, len(a) if a else 0, len(b) if b else 0, len(groups), len(links),
              sum(count[p] == highest[p[0]] for p in links), sum(count[p] for p in links),
              hashlib.sha256(digest.encode()).hexdigest() if groups else "")] += 1
    assert Counter(map(tuple, alignment.align_tokenizers(docs, first, second).collect())) == want
    assert alignment.align_tokenizers(docs.limit(0), first, second).count() == 0


def test_postings_round_trip():
    rng = np.random.default_rng(0)
    for size in (1, 7, 1024, 1025, 9000, alignment.BLOCK_DOCUMENTS):
        for most in (1, 2, 300):
            places = np.sort(rng.permutation(alignment.BLOCK_DOCUMENTS)[:size])
            links = rng.integers(1, most + 1, size)
            n, documents, planes = alignment.pack_postings(places, links)
            back = alignment.unpack_postings(n, documents, planes)
            assert n == size and (back[0] == places).all() and (back[1] == links).all()


def _near(one, other):
    """Whether one letter inserted, deleted or replaced makes one word the other."""
    short, long = sorted((one, other), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) == 1
    return len(short) + 1 == len(long) and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spellings_against_all_pairs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abàÿ", k=rng.randint(1, 6))) for _ in range(400)] + ["aaaaa", "aaaaaa", "b" * 900]
    words += [word[:-1] + "a" for word in words[-3:]]
    texts = [rng.choice([" ", ", ", "7", "\n"]).join(
        rng.choice([w, w.upper() if w.isascii() else w]) for w in rng.choices(words, weights=[1.015 ** i for i in range(len(words))], k=900))
        for _ in range(12)] + [None, "", "Ä×÷ÿàÀ"]
    docs = spark.createDataFrame([(t,) for t in texts + texts[:1]], "text string").withColumn("word", F.lit("clash"))
    count = Counter(w for t in texts + texts[:1] for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), t or "")))
    count = {w: n for w, n in count.items() if len(w) >= 4 and n >= 3}
    near = {w: sorted((v for v in count if _near(v, w)), key=lambda v: (-count[v], v)) for w in count}
    form = {w: v[0] for w, v in near.items() if v and count[v[0]] >= 2 * count[w]}

    def root(word):
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items()}
    assert len(form) > 20 and any(form.get(v) for v in form.values())
    found = list(map(tuple, spelling.group_spellings(docs, shortest=4).collect()))
    assert len(found) == len(want) and set(found) == want
    assert spelling.group_spellings(docs.limit(0)).count() == 0
