"""Personal data in texts, by weak supervision over pattern matches.

Patterns propose spans: e-mail and IP addresses, card and phone numbers. Spans that pass their
kind's own test are certain. For the others (a card number with a wrong check digit, a local
phone number) three labelers vote: the shape of the match, the words of a gazetteer before
it, and the characters around it. Expectation-maximisation over the counts of all vote
patterns estimates how reliable each labeler is and how likely each pattern is personal data;
a span classifier trained on those chances then decides, by votes and length.

Everything that touches a text is a built-in Spark function. Only the counts of the vote
patterns, a few dozen numbers, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

#: What proposes a span of each kind. A match that can't be extended starts no second search
#: inside itself, so long runs of digits or letters take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Seven or more digits with blanks, dots, hyphens and brackets between them. What other patterns
#: propose is matched first, so that it isn't proposed again in parts.
OTHERS = rf"{PATTERNS['phone']}|{PATTERNS['ip']}|[0-9](?:[ -]?[0-9]){{8,}}+"
LOCAL_PHONE = rf"{OTHERS}|\(?[0-9](?:[ ().-]{{0,2}}[0-9]){{6,14}}+"
#: One of these, anywhere in the text, is needed for any match of the kind.
NEEDED = {"email": "@", "ip": ".", "card": None, "phone": "+"}
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"

#: Words that announce a number or an address, in English, French, German and Spanish.
GAZETTEER = (
    "account", "address", "call", "card", "cell", "contact", "credit", "fax", "ip", "mail", "mobile", "number",
    "phone", "tel", "adresse", "appelez", "carte", "compte", "karte", "konto", "nummer", "telefon", "cuenta",
    "llame", "tarjeta",
)
CONTEXT = 24
#: A match that fails its kind's test needs so many digits to be voted on; local phone numbers don't.
LEAST_DIGITS = 9
#: Matches of a text whose places are summed up together.
BLOCK = 64


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda x, i: F.when(i % 2 == 0, x.cast("int")).otherwise(F.pmod(x.cast("int") * 2, F.lit(10)) + F.when(x.cast("int") > 4, 1).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _certain(kind: str, span: Column) -> Column:
    """Whether a match of the kind's pattern passes the kind's own test."""
    digits = F.regexp_replace(span, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": span.rlike(IP_PARTS),
        "card": F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _sums_before(steps: Column) -> Column:
    """The sum of all values before each value of an array.

    An array can only be built by appending to a copy, so the sums are made in blocks: the copies
    stay short, and a text with very many matches takes little more time per match than others.
    """
    blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.size(steps) - 1, F.lit(0)), F.lit(BLOCK)), lambda at: F.slice(steps, at + 1, F.lit(BLOCK)))
    add = lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x))
    own = lambda values: F.slice(F.aggregate(values, F.array(F.lit(0)), add), F.lit(1), F.size(values))
    total = lambda block: F.aggregate(block, F.lit(0), lambda done, x: done + x)
    return F.flatten(F.zip_with(blocks, own(F.transform(blocks, total)), lambda block, base: F.transform(own(block), lambda x: x + base)))


def _digits(span: Column) -> Column:
    return F.length(F.regexp_replace(span, "[^0-9]", ""))


def _worth(kind: str) -> Callable[[Column], Column]:
    """Whether a match is certain, or long enough to be voted on."""
    return lambda p: _certain(kind, p["span"]) | (_digits(p["span"]) >= LEAST_DIGITS)


def _voted(number: int, local: bool = False) -> Callable[[Column], Column]:
    """A match with its place as a span with votes. A ``local`` phone number is never certain."""

    def span(p: Column) -> Column:
        near = F.lower(F.right(p["before"], F.lit(CONTEXT)))
        joined = F.right(p["before"], F.lit(1)).rlike(r"[\p{L}\p{N}.]") | F.left(p["after"], F.lit(1)).rlike(r"[\p{L}\p{N}]")
        start = p["at"] + F.length(p["before"])
        return F.struct(
            F.lit(number).alias("kind"),
            start.alias("start"),
            (start + F.length(p["span"])).alias("end"),
            (F.lit(False) if local else _certain(KINDS[number], p["span"])).alias("sure"),
            _digits(p["span"]).between(10, 19).cast("int").alias("shape"),
            near.rlike(r"\b(?:" + "|".join(GAZETTEER) + r")\b").cast("int").alias("word"),
            (~joined).cast("int").alias("edge"),
        )

    return span


def proposed_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``proposed``: an array of (kind, start, end, sure, shape, word, edge).

    Places count code points, ends are exclusive. A text without matches costs one search.
    """
    text, matches, found = F.coalesce(F.col("text").cast("string"), F.lit("")), [], []
    for kind, pattern in [*PATTERNS.items(), ("local", LOCAL_PHONE)]:
        local = kind == "local"
        number = KINDS.index("phone" if local else kind)
        # the texts between matches give the places of the matches
        between = F.split(text, pattern, -1)
        pairs = F.arrays_zip(
            F.regexp_extract_all(text, F.lit(f"({pattern})"), 1).alias("span"),
            between.alias("before"),
            F.slice(between, F.lit(2), F.size(between)).alias("after"),
        )
        if local:
            present = text.rlike(r"[0-9](?:[ ().-]{0,2}[0-9]){6}")
        else:
            present = F.contains(text, F.lit(NEEDED[kind])) if NEEDED[kind] else text.rlike("[0-9][ -]?[0-9]")
        matches.append(F.when(present, F.filter(pairs, lambda p: p["span"].isNotNull())).alias(kind))

        own = F.col("proposed")[kind]
        places = _sums_before(F.transform(own, lambda p: F.length(p["before"]) + F.length(p["span"])))
        placed = F.zip_with(own, places, lambda p, at: F.struct(p["span"], p["before"], p["after"], at.alias("at")))
        worth = F.filter(placed, (lambda p: ~p["span"].rlike(f"^(?:{OTHERS})$")) if local else _worth(kind))
        none = F.expr("array()").cast("array<struct<kind:int,start:int,end:int,sure:boolean,shape:int,word:int,edge:int>>")
        found.append(F.when(F.size(own) > 0, F.transform(worth, _voted(number, local))).otherwise(none))
    return docs.withColumn("proposed", F.struct(*matches)).withColumn("proposed", F.array_sort(F.concat(*found)))


def reliabilities(counts: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Chance that a span with each pattern of votes is personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth. The start is the share of yes votes.
    """
    chance = {votes: (1 + sum(votes)) / (2 + len(votes)) for votes, _ in counts}
    for _ in range(rounds):
        logs = {votes: 0.0 for votes in chance}
        for truth, sign in ((True, 1), (False, -1)):
            weight = {v: n * (chance[v] if truth else 1 - chance[v]) for v, n in counts}
            total = sum(weight.values())
            for v in logs:
                logs[v] += sign * math.log(total + 1)
                for k, vote in enumerate(v):
                    agree = sum(w for other, w in weight.items() if other[k] == vote)
                    logs[v] += sign * math.log((agree + 1) / (total + 2))
        chance = {v: 1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for v, x in logs.items()}
    return chance


def span_weights(counts: list[tuple[tuple[int, ...], int]], steps: int = 400) -> list[float]:
    """Weights of the votes, and a constant, of a logistic classifier trained on those chances."""
    chance, total = reliabilities(counts), sum(n for _, n in counts) or 1
    size = len(counts[0][0]) if counts else 0
    weights = [0.0] * (size + 1)
    for _ in range(steps):
        slopes = [0.001 * w for w in weights]
        for votes, n in counts:
            given = (*votes, 1)
            miss = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, given)))) - chance[votes]
            slopes = [s + miss * x * n / total for s, x in zip(slopes, given)]
        weights = [w - 2 * s for w, s in zip(weights, slopes)]
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Adds ``spans`` to ``docs``: (kind, start, end, sure), by kind and start.

    ``sure`` spans passed their kind's test; the others were accepted by the trained classifier.
    A null or empty text has none. The votes of all uncertain spans of ``docs`` train it.
    """
    proposed = proposed_spans(docs)
    votes = ["shape", "word", "edge"]
    counts = (
        proposed.select(F.explode(F.filter("proposed", lambda s: ~s["sure"])).alias("s")).groupBy(*[F.col(f"s.{v}").alias(v) for v in votes]).count().collect()
    )
    weights = span_weights(sorted((tuple(r[v] for v in votes), r["count"]) for r in counts)) if counts else [0.0] * 4
    score = lambda s: sum((s[v] * w for v, w in zip(votes, weights)), F.lit(weights[-1]))
    spans = F.filter("proposed", lambda s: s["sure"] | ((score(s) > 0) & (s["word"] + s["shape"] + s["edge"] >= 2)))
    return proposed.withColumn("spans", F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"], s["sure"]))).drop("proposed")


def _written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _is(number: int) -> Callable[[Column], Column]:
    """True for the kind with this number, null for others."""
    return lambda kind: F.when(kind == number, True)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, and how much of each certain kind."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    sure = F.filter("spans", lambda s: s["sure"])
    kinds = F.transform(sure, lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.transform(kinds, _is(k)))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written(sure), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
