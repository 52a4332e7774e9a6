"""Secret scanning with multipart credential linking.

Strong patterns are reported wherever they stand: long values assigned to a
password-like name, cloud access keys and long hexadecimal strings.  Weak parts
(a short password, a user or client id, an address) are common in harmless text, so
they are reported only when a complementary part stands in the same scope: a secret
beside an identifier or an address, and the other way round.

Positions count code points from 0 and ends are exclusive.  Everything here is made
of Spark's own expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpop.session import checkpointed

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: kind, part it plays, pattern (with the value as group 1, if the value's length counts).
PATTERNS = (
    ("assign", "secret", r"(?i:password|passwd|secret|token|api_?key)" + _VALUE),
    ("access", "identifier", r"(AKIA[A-Z0-9]{14,})"),
    ("hex", "secret", r"([0-9a-f]{16,})"),
    ("password", "secret", r"(?i:\b(?:pwd|pass|passphrase|auth|credential))" + _VALUE),
    ("identifier", "identifier",
     r"(?i:\b(?:user|username|login|account|client_?id|access_?key_?id))" + _VALUE),
    ("endpoint", "endpoint",
     r"((?i:[a-z][a-z0-9+]{1,15}://)[A-Za-z0-9_.:@/-]+|\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b)"),
)
STRONG = ("assign", "access", "hex")
#: Values assigned to a password-like name are strong from this length on, weak from the next.
STRONG_VALUE, WEAK_VALUE = 12, 6
#: Parts belong together when they start at most so many characters apart.
SCOPE = 200

_MARK = "\0"
_SPANS = "array<struct<start:bigint,end:bigint,value:bigint>>"


def _matches(text: Column, pattern: str) -> Column:
    """Spans (start, end, length of the value) of all matches, leftmost first."""
    marked = F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}")
    pieces = F.split(marked, _MARK)  # between matches, match, between matches, ...
    length = lambda c: F.length(c).cast("long")
    steps = F.when(F.size(pieces) > 1, F.transform(
        F.sequence(F.lit(0), F.size(pieces) - 2, F.lit(2)),
        lambda i: F.struct(length(F.get(pieces, i)).alias("gap"),
                           length(F.get(pieces, i + 1)).alias("size"),
                           length(F.regexp_extract(F.get(pieces, i + 1), pattern, 1)).alias("value"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(steps, start, lambda done, s: F.struct(
        (done["at"] + s["gap"] + s["size"]).alias("at"),
        F.concat(done["spans"], F.array(F.struct(
            (done["at"] + s["gap"]).alias("start"),
            (done["at"] + s["gap"] + s["size"]).alias("end"), s["value"].alias("value"))))
        .alias("spans")), lambda done: done["spans"])


def _candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text_key, start, end, kind, part, strong) of every match of every pattern."""
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), _MARK, "\n")
    found = F.array(*(F.struct(F.lit(kind).alias("kind"), F.lit(part).alias("part"),
                               _matches(F.col("text"), pattern).alias("spans"))
                      for kind, part, pattern in PATTERNS))
    return (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), text.alias("text"))
            .select("doc_id", "text_key", F.inline(found))
            .select("doc_id", "text_key", "kind", "part", F.inline("spans"))
            .withColumn("strong", F.col("kind").isin(*STRONG)
                        & ((F.col("kind") != "assign") | (F.col("value") >= STRONG_VALUE)))
            .where(F.col("strong") | (F.col("value") >= WEAK_VALUE))
            .withColumn("kind", F.when(~F.col("strong") & (F.col("kind") == "assign"), "password")
                        .otherwise(F.col("kind")))
            .drop("value").distinct())


def _same_text(doc_id: Column, text_key: Column, other_id: str, other_key: str) -> Column:
    """Null ids are equal; the text tells their rows, and others that share an id, apart."""
    return doc_id.eqNullSafe(F.col(other_id)) & (text_key == F.col(other_key))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 scope: int = SCOPE) -> DataFrame:
    """(doc_id, text_key, kind, start, end) of every secret in every whole text.

    ``text_key`` is the ``xxhash64`` of the text, so rows without an id, or with the same id and
    different texts, have spans of their own.  Equal rows are listed once.  A null text is
    empty.  Other columns of ``docs`` are ignored.
    """
    found = checkpointed(_candidates(docs, id_col, text_col))
    secret = F.col("part") == "secret"
    near = (found.select(F.col("doc_id").alias("near_id"), F.col("text_key").alias("near_key"),
                         F.col("start").alias("near_start"), secret.alias("near_secret"))
            .withColumn("stretch", F.explode(F.array(*(
                F.floor(F.col("near_start") / scope) + i for i in (-1, 0, 1))))))
    weak = found.where("not strong").withColumn("place", F.floor(F.col("start") / scope))
    # A stretch of text holds few parts, so no key of this join is large; only existence counts.
    linked = weak.join(near, _same_text(F.col("doc_id"), F.col("text_key"), "near_id", "near_key")
                       & (F.col("place") == F.col("stretch"))
                       & (secret != F.col("near_secret"))
                       & (F.abs(F.col("start") - F.col("near_start")) <= scope), "left_semi")
    columns = ["doc_id", "text_key", "kind", "start", "end"]
    return found.where("strong").select(columns).unionByName(linked.select(columns))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by ``<KIND>``; addresses stay.

    Rows, columns and their order are kept.  Overlapping secrets become one placeholder
    of the kind that starts first.  A null text stays null.
    """
    before = Window.partitionBy("doc_id", "text_key").orderBy("start", "end", "kind").rowsBetween(
        Window.unboundedPreceding, -1)
    cuts = (find_secrets(docs, id_col, text_col).where("kind != 'endpoint'")
            .withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0)))
            .where("end > done"))
    # Where a span overlaps the one before, only its rest is cut, without a placeholder.
    cuts = (cuts.withColumn("name", F.when((F.col("start") >= F.col("done")), F.concat(
                F.lit("<"), F.upper("kind"), F.lit(">"))).otherwise(""))
            .groupBy(F.col("doc_id").alias("secrets_of_"), F.col("text_key").alias("secrets_key_"))
            .agg(F.array_sort(F.collect_list(F.struct("start", "end", "done", "name"))).alias("cuts_")))
    text = F.col(text_col)
    piece = lambda a, b: F.substring(text, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))
    clean = F.concat(
        F.array_join(F.transform("cuts_", lambda c: F.concat(piece(c["done"], c["start"]), c["name"])), ""),
        F.substring(text, (F.element_at("cuts_", -1)["end"] + 1).cast("int"), F.lit(2**31 - 1)))
    columns = docs.columns
    return (docs.join(cuts, _same_text(docs[id_col], F.xxhash64(docs[text_col]), "secrets_of_", "secrets_key_"),
                      "left")
            .withColumn(text_col, F.when(F.col("cuts_").isNull(), text).otherwise(clean))
            .select(*columns))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: counts by strong kind, their fingerprint, and all spans as text.

    Spans are written ``kind:start:end``, by start and then in the order of ``PATTERNS``.
    Documents without secrets are listed too.
    """
    kinds = list(dict.fromkeys(kind for kind, _, _ in PATTERNS))
    rank = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    spans = (find_secrets(docs).withColumn("strong", F.col("kind").isin(*STRONG))
             .groupBy(F.col("doc_id").alias("secrets_of"), F.col("text_key").alias("secrets_key"))
             .agg(F.array_sort(F.collect_list(F.struct(
                 "start", rank.alias("rank"), "end", "kind", "strong"))).alias("all")))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    listed = F.coalesce(F.col("all"), F.array().cast(spans.schema["all"].dataType))
    count = lambda kind: F.size(F.filter("all", lambda s: s["kind"] == kind)).cast("long")
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"))
            .join(spans, _same_text(F.col("doc_id"), F.col("text_key"), "secrets_of", "secrets_key"), "left")
            .withColumn("all", listed)
            .select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in STRONG),
                    F.sha2(written(F.filter("all", lambda s: s["strong"])), 256)
                    .alias("base_sha256"), written(F.col("all")).alias("spans")))
