"""Personal data found by weak supervision, in Spark expressions alone.

Patterns propose spans. Fixed-format kinds (e-mail, IP address, card and
phone number) are reported whenever their pattern and checks hold. Looser
patterns propose further spans: phone numbers without a country code,
spelled-out e-mail addresses, social security numbers, bank accounts and
names, which follow a title or begin with a listed given name.

Spans announced as something else ("order 123-45-6789", "Laura Street") and
numbers that nobody can have are dropped. On the others labelers vote: the format,
word lists, the words before a span, other personal data close by, and repeated use.
Expectation-maximisation over the counts of vote patterns estimates how reliable
every labeler is, and the resulting probabilities train a logistic classifier,
which decides on the proposed spans.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moorline.llm.common import free_name, let
from moorline.llm.spans import all_spans, digits, find_spans

KINDS = ("email", "ip", "card", "phone")

# Each pattern starts with what can open a match and then looks back, so that
# a long run of digits or letters is tried once, not from each of its characters.
_LOCAL = r"A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"
CARD = r"[0-9](?<![0-9][0-9])(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Common given names.
GIVEN_NAMES = (
    "Ahmed", "Alexander", "Ali", "Ana", "Andrea", "Anna", "Antonio", "Carlos", "Charles", "Claire",
    "Daniel", "David", "Elena", "Elizabeth", "Emma", "Fatima", "François", "George", "Hans", "Ivan",
    "James", "Jean", "Jennifer", "John", "José", "Juan", "Julia", "Jürgen", "Karen", "Laura",
    "Linda", "Luis", "Maria", "María", "Marie", "Mary", "Michael", "Mohammed", "Olga", "Patricia",
    "Paul", "Peter", "Pierre", "Robert", "Sarah", "Sofia", "Susan", "Thomas", "William", "Wolfgang",
)
_LISTED = rf"(?:{'|'.join(GIVEN_NAMES)})"
_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof)\."
_NAME = r"\p{Lu}(?:[\p{L}\p{M}]|['’-]\p{L})++"

#: Looser patterns: the kind they propose and the pattern.
PROPOSED = {
    "local_phone": r"(?<![0-9+).-])(?<![0-9)+] )\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "spelled_email": r"[A-Za-z0-9._-]{2,64}+ ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]{2,63}+"
                     r" ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z]{2,24}",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "iban": r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Z0-9])",
    "name": rf"(?<!\p{{L}})(?:{_TITLE} {_NAME}(?: {_NAME})?|{_LISTED} {_NAME})",
}
NUMBERS = ("local_phone", "ssn", "iban")

#: Strings of which a match must contain one, for kinds that are slow to search for.
HINTS = {"spelled_email": ("(at)", "[at]")}

# Words that announce personal data shortly before it, and words that announce other numbers.
_NUMBER = r"(?:\W{1,3}(?:no|nr|number|is|at|was))?\W*$"
CUES = (r"(?i)(?<!\p{L})(?:phone|telephone|tel|call|mobile|cell|fax|e-?mail|mail|contact|write to|ssn|"
        rf"social security|iban|account|name|signed|dear|by){_NUMBER}")
OTHER_CUES = (r"(?i)(?<!\p{L})(?:isbn|issn|version|order|invoice|part|figure|table|section|page|ticket|"
              rf"tracking|serial|model|article|item|reference|ref){_NUMBER}")
# Last words of places and institutions that are named after people.
PLACES = (r" (?:Street|Road|Avenue|Lane|Square|Park|Bridge|Island|River|Lake|Hospital|School|College|"
          r"University|Museum|Airport|Prize|Award)$")

#: Characters within which another kind of personal data speaks for a span.
NEAR = 100
LABELERS = ("format", "word_list", "context", "nearby", "repeated")
FEATURES = (*LABELERS, "digit_share", "long", "fixed_kind")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def worth(d: Column, i: Column) -> Column:
        d = d.cast("int")
        twice = d * 2
        return F.when(i % 2 == 0, d).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    found = F.regexp_extract_all(F.reverse(number), F.lit("[0-9]"), F.lit(0))
    return F.aggregate(F.transform(found, worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def _octets_fit(address: Column) -> Column:
    def fits(part: Column) -> Column:
        number = F.regexp_replace(part, "^0+(?=[0-9])", "")
        return (F.length(number) <= 3) & (F.left(number, F.lit(3)).cast("int") <= 255)

    return F.forall(F.split(address, r"\."), fits)


def fixed_spans(text: Column) -> Column:
    """E-mail and IP addresses, card and phone numbers, by start and kind."""
    def fitting(spans: Column, test) -> Column:
        return F.filter(spans, lambda s: test(s["match"]))

    return all_spans(
        find_spans(text, "email", 0, EMAIL, hints=("@",)),
        fitting(find_spans(text, "ip", 1, IP), _octets_fit),
        fitting(find_spans(text, "card", 2, CARD), lambda m: luhn(digits(m))),
        fitting(find_spans(text, "phone", 3, PHONE, hints=("+",)),
                lambda m: F.length(digits(m)).between(10, 15)),
    )


def proposed_spans(text: Column, fixed: Column) -> Column:
    """Spans of the looser patterns that overlap no fixed-format span."""
    found = all_spans(*[find_spans(text, kind, len(KINDS) + i, pattern, HINTS.get(kind, ()))
                        for i, (kind, pattern) in enumerate(PROPOSED.items())])
    return F.filter(found, lambda s: ~F.exists(
        fixed, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))


def checksum_fits(account: Column) -> Column:
    """Whether a bank account number leaves 1 when divided by 97, letters counting from 10."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.left(plain, F.lit(4)))

    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.regexp_extract_all(turned, F.lit("[A-Z0-9]"), F.lit(0)), F.lit(0), add) == 1


def _features(span: Column, nearby: Column, repeated: Column) -> Column:
    """Votes are 1 (personal), -1 (not personal) or 0 (no opinion); other features are 0 or 1.

    ``ruled_out`` tells whether the span cannot be personal data.
    """
    match, before, kind = span["match"], span["before"], span["kind"]
    number = digits(match)

    announced = before.rlike(CUES)
    possible = (
        F.when(kind == "local_phone", announced | number.rlike("^[2-9][0-9]{2}[2-9]"))
        .when(kind == "ssn", number.rlike("^(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)"))
        .when(kind == "iban", checksum_fits(match)).otherwise(True))
    listed = (kind == "name") & match.rlike(rf"^{_TITLE}|(?:^| ){_LISTED}(?: |$)")
    other_use = F.when(kind == "name", match.rlike(PLACES)).otherwise(
        kind.isin(*NUMBERS) & before.rlike(OTHER_CUES) & ~announced)
    return F.struct(
        kind.isin(*KINDS, *NUMBERS).cast("int").alias("format"), listed.cast("int").alias("word_list"),
        announced.cast("int").alias("context"), nearby.cast("int").alias("nearby"),
        F.when(repeated & kind.isin(*NUMBERS), -1).otherwise(0).alias("repeated"),
        (F.length(number) * 2 > F.length(match)).cast("int").alias("digit_share"),
        (F.length(match) > 20).cast("int").alias("long"),
        kind.isin(*KINDS).cast("int").alias("fixed_kind"), (other_use | ~possible).alias("ruled_out"),
    )


def judged_spans(spans: Column) -> Column:
    """Every span with its ``features``, by place.

    Spans are compared with their neighbours in sorted order alone, so that the work
    grows with their number in very long texts too.
    """
    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["match"] == b["match"], F.lit(False))

    def count_uses(sorted_: Column) -> Column:
        # Of three equal matches in a row, each has the other two within two places.
        def mark(s: Column, i: Column) -> Column:
            around = [same(s, F.get(sorted_, i + d)) for d in (-2, -1, 1, 2)]
            return F.struct(s["span"].alias("span"),
                            (around[0] | around[3] | (around[1] & around[2])).alias("repeated"))

        return F.transform(sorted_, mark)

    def look_around(placed: Column) -> Column:
        def judge(s: Column, i: Column) -> Column:
            span, last, next_ = s["span"], F.get(placed, i - 1)["span"], F.get(placed, i + 1)["span"]
            nearby = (F.coalesce((last["kind"] != span["kind"]) & (span["start"] - last["end"] <= NEAR), F.lit(False))
                      | F.coalesce((next_["kind"] != span["kind"]) & (next_["start"] - span["end"] <= NEAR),
                                   F.lit(False)))
            return F.struct(span.alias("span"), _features(span, nearby, s["repeated"]).alias("features"))

        return F.transform(placed, judge)

    by_match = F.sort_array(F.transform(spans, lambda s: F.struct(s["match"].alias("match"), s.alias("span"))))
    return let(F.sort_array(let(by_match, count_uses)), look_around)


@dataclass(frozen=True)
class SpanModel:
    """Logistic weights by feature, and how often each labeler is right."""

    bias: float
    weights: dict[str, float]
    reliability: dict[str, float]

    def score(self, features: Column) -> Column:
        total = F.lit(self.bias)
        for name, weight in self.weights.items():
            total = total + features[name] * F.lit(weight)
        return 1 / (1 + F.exp(-total))


def estimate(patterns: list[dict], rounds: int = 30, start: float = 0.8) -> SpanModel:
    """Fit labeler reliabilities and the span classifier to counts of feature patterns.

    ``patterns`` has one entry for each combination of features, at most a
    few hundred whatever the corpus holds, with its count ``n``. Fixed-format
    spans have passed their checks and count as known personal data.
    Reliabilities start at ``start`` and are smoothed towards it, so that a
    corpus without proposed spans leaves the labelers trusted.
    """
    right = dict.fromkeys(LABELERS, start)
    prior = 0.5
    chance = [1.0] * len(patterns)
    for _ in range(rounds):
        for i, p in enumerate(patterns):
            if p["fixed_kind"]:
                continue
            odds = math.log(prior / (1 - prior)) + sum(
                p[name] * math.log(right[name] / (1 - right[name])) for name in LABELERS)
            chance[i] = 1 / (1 + math.exp(-odds))
        for name in LABELERS:
            hits, votes = 10 * start, 10.0
            for p, c in zip(patterns, chance):
                if p[name]:
                    hits += p["n"] * (c if p[name] > 0 else 1 - c)
                    votes += p["n"]
            right[name] = min(0.99, max(0.51, hits / votes))
        free = [(p["n"], c) for p, c in zip(patterns, chance) if not p["fixed_kind"]]
        prior = (5 + sum(n * c for n, c in free)) / (10 + sum(n for n, _ in free))
        prior = min(0.95, max(0.05, prior))

    # The labelers' log odds are where the classifier starts; training moves
    # it to what the estimated probabilities say about the other features.
    weights = dict.fromkeys(FEATURES, 0.0) | {
        name: math.log(right[name] / (1 - right[name])) for name in LABELERS}
    bias = math.log(prior / (1 - prior))
    total = sum(p["n"] for p in patterns) or 1
    for _ in range(300):
        slope, slopes = 0.0, dict.fromkeys(FEATURES, 0.0)
        for p, c in zip(patterns, chance):
            z = bias + sum(weights[f] * p[f] for f in FEATURES)
            miss = p["n"] / total * (c - 1 / (1 + math.exp(-max(-30.0, min(30.0, z)))))
            slope += miss
            for f in FEATURES:
                slopes[f] += miss * p[f]
        bias += 0.5 * slope
        for f in FEATURES:
            weights[f] += 0.5 * slopes[f]
    return SpanModel(bias, weights, right)


def with_candidates(docs: DataFrame, name: str, text_col: str = "text") -> DataFrame:
    """Add ``pii_fixed``, an array of spans, and all spans with their features as ``name``."""
    text, fixed = F.coalesce(F.col(text_col), F.lit("")), F.col("pii_fixed")
    return docs.withColumn("pii_fixed", fixed_spans(text)).withColumn(
        name, judged_spans(F.concat(fixed, proposed_spans(text, fixed))))


def train(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Estimate the model from every candidate span in ``docs``."""
    found = with_candidates(docs.select(F.col(text_col).alias("text")), "judged")
    patterns = (
        found.select(F.explode("judged.features").alias("f")).where(~F.col("f.ruled_out")).groupBy("f").agg(F.count("*").alias("n"))
        .select("f.*", "n").orderBy(*FEATURES).collect())
    return estimate([r.asDict() for r in patterns])


def find_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text",
                       least: float = 0.5) -> DataFrame:
    """Add ``pii_fixed``, and ``pii``: those and the proposed spans scored ``least`` or more.

    Spans have start, end (exclusive, in code points), kind, match and the
    characters before it. NULL and empty texts have none. Repeated rows are
    judged alike.
    """
    judged = free_name(docs, "judged")
    found = with_candidates(docs, judged, text_col)

    def personal(s: Column) -> Column:
        f = s["features"]
        return (f["fixed_kind"] == 0) & ~f["ruled_out"] & (model.score(f) >= least)

    chosen = F.transform(F.filter(judged, personal), lambda s: s["span"])
    return found.withColumn("pii", all_spans(F.col("pii_fixed"), chosen)).drop(judged)
