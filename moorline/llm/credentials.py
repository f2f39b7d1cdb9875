"""Secrets in text, with weak findings confirmed by the parts they belong with.

Fixed patterns find assigned secrets, access key ids and long hexadecimal
strings; these are always reported. Weaker parts (a user name, a random-looking
token, an address of a service) say little alone. They are reported when a
complementary part stands nearby: a secret beside an identifier or endpoint.
The search is an interval join of the parts within one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moorline.llm.common import free_name, hint_small
from moorline.llm.spans import NO_SPANS, all_spans, find_spans

KINDS = ("assign", "access", "hex")

ASSIGN = (r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
          r"[A-Za-z0-9+/_.=-]+")
ASSIGNED_VALUE = r"(?i)^(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?(.*)$"
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f](?<![0-9a-f][0-9a-f])[0-9a-f]{31,}+"

# Names may carry a prefix, as in DB_USER or private_key, but are no ends of other words.
NAME_START = r"(?i)(?<![\p{L}\p{N}])"

#: Weak kinds: the part of a credential each stands for, and its pattern.
WEAK = {
    "user": ("identifier", NAME_START + r"(?:user(?:name)?|login|client_?id|account)[\"']?\x20?[:=]"
                           r"\x20?[\"']?[A-Za-z0-9._@-]{3,64}+"),
    "key": ("secret", NAME_START + r"(?:pwd|pass|key|credential|auth)[\"']?\x20?[:=]"
                      r"\x20?[\"']?[A-Za-z0-9+/_.=-]{8,}+"),
    "random": ("secret", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[a-z0-9+/_=-]*+[A-Z])"
                         r"(?=[A-Z0-9+/_=-]*+[a-z])[A-Za-z0-9+/_=-]{20,}+"),
    "endpoint": ("endpoint", r"(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|s3|ftp)://"
                             r"[^\x20\x09-\x0D\"'<>]+"),
}
PART = {"assign": "secret", "hex": "secret", "access": "identifier"} | {
    kind: part for kind, (part, _) in WEAK.items()}


def fixed_spans(text: Column) -> Column:
    """Assigned secrets, access key ids and long hexadecimal strings, by start and kind."""
    assigned = F.filter(
        find_spans(text, "assign", 0, ASSIGN),
        lambda s: F.length(F.regexp_extract(s["match"], ASSIGNED_VALUE, 1)) >= 8)
    return all_spans(assigned, find_spans(text, "access", 1, ACCESS, hints=("AKIA",)),
                     find_spans(text, "hex", 2, HEX))


def weak_spans(text: Column, fixed: Column) -> Column:
    """Spans of the weak patterns that overlap no fixed one."""
    found = all_spans(*[find_spans(text, kind, len(KINDS) + i, pattern)
                        for i, (kind, (_, pattern)) in enumerate(WEAK.items())])
    return F.filter(found, lambda s: ~F.exists(
        fixed, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))


def _part(span: Column) -> Column:
    kinds = F.create_map(*[F.lit(x) for pair in PART.items() for x in pair])
    return kinds[span["kind"]]


def linked_parts(found: DataFrame, key: str, reach: int) -> DataFrame:
    """Weak parts with a complementary part at most ``reach`` characters away.

    ``found`` has ``key``, ``secrets_fixed`` and ``secrets_weak``. Places are cut into
    stretches of ``reach`` characters and each part is offered to its own and
    the neighbouring stretches, so that a comparison never leaves them; the
    semi-join returns a weak part once, however many partners it has.
    """
    both = F.concat("secrets_fixed", "secrets_weak")
    parts = found.where(F.size("secrets_weak") > 0).where(F.exists(
        both, lambda s: _part(s) == "secret") & F.exists(both, lambda s: _part(s) != "secret"))
    parts = parts.checkpoint()  # few rows, used three times
    weak = (parts.select(key, F.explode("secrets_weak").alias("span")).distinct()
            .withColumn("stretch", F.floor(F.col("span.start") / reach))
            .withColumn("part", _part(F.col("span"))))
    offered = (parts.select(F.col(key).alias("k"), F.explode(both).alias("other")).distinct()
               .select("k", _part(F.col("other")).alias("other_part"),
                       F.col("other.start").alias("s"), F.col("other.end").alias("e"))
               .withColumn("near", F.explode(F.sequence(
                   F.floor(F.col("s") / reach) - 1, F.floor(F.col("e") / reach) + 1))))
    # A weak part can be longer than a stretch; what follows it lies near its end.
    by_end = weak.withColumn("stretch", F.floor(F.col("span.end") / reach))
    fits = (
        (F.col(key) == F.col("k")) & (F.col("stretch") == F.col("near"))
        & ((F.col("part") == "secret") != (F.col("other_part") == "secret"))
        & (F.col("s") - F.col("span.end") <= reach) & (F.col("span.start") - F.col("e") <= reach))
    return (weak.unionByName(by_end).distinct().join(offered, fits, "left_semi")
            .groupBy(key).agg(F.sort_array(F.collect_set("span")).alias("_linked_spans")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 reach: int = 200) -> DataFrame:
    """Add ``secrets_fixed``, and ``secrets``: those and the linked weak parts.

    Spans have start, end (exclusive, in code points), kind, match and the
    characters before it. NULL and empty texts have none. Rows that repeat an
    id with the same text get the same spans; with another text, their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = free_name(docs, "_key")
    found = docs.withColumn(key, F.xxhash64(id_col, text_col)).withColumn(
        "secrets_fixed", fixed_spans(text))
    weak = found.withColumn("secrets_weak", weak_spans(text, F.col("secrets_fixed")))
    linked = linked_parts(weak.select(key, "secrets_fixed", "secrets_weak"), key, reach)
    linked = hint_small(linked.checkpoint())
    return found.join(linked, key, "left").withColumn("secrets", all_spans(
        F.col("secrets_fixed"), F.coalesce("_linked_spans", F.array().cast(NO_SPANS)),
    )).drop(key, "_linked_spans")


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """The text with every span replaced by ``mask``; overlapping spans become one.

    ``spans`` are in order of their start.
    """
    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        piece = F.when(s["start"] >= done["at"], F.concat(gap, F.lit(mask))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.concat(done["out"], F.array(piece)).alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    masked = F.aggregate(spans, first, step, lambda done: F.concat(
        F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
