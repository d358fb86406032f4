"""Personal data in texts: exact patterns, and a classifier for the rest.

Mail addresses, IP addresses, payment cards and international phone numbers
that satisfy an exact rule are always found (``exact_spans``).  Other numbers,
such as a phone number without its country code or broken over two lines, may
or may not be personal.  For these, weak labelers vote: a telephone regex, a
gazetteer of calling codes and card issuers, the words in front of the number
and a check digit.  No labeler is right all the time, so ``learn`` estimates
how reliable each is by expectation maximisation over all numbers of the
corpus, and with the resulting probabilities trains a naive Bayes classifier
over features of the span.  Its weights decide on every number.

Everything per text is a Spark expression.  Training aggregates the votes and
features, whose combinations are limited by their definition, and only these
counts reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# The possessive forms match what the plain rules match, in linear time and without deep recursion:
# email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+    ip [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
# card [0-9]([\x20-]?[0-9])+    phone \+[0-9][\x20().0-9-]+[0-9]
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: In a list, a number ends where the next one starts: after a telephone number that another follows, and at
#: the end of a line or cell whose neighbour has a whole number too.
_LOCAL = r"(?:\+?(?:[0-9]{1,3}[\s.-]{1,3})?(?:\([0-9]{3}\)|[0-9]{3})[\s.-]{0,3}[0-9]{3}[\s.-]{0,3}[0-9]{4}|[0-9]{3}-[0-9]{4})(?![0-9A-Za-z@-])"
_IN_LINE = r"[+(]{0,2}[0-9](?:[\x20().-]{0,3}[0-9]){6,18}+(?![0-9A-Za-z@-])"
_LISTED = rf"{_LOCAL}(?=\s{{1,9}}{_LOCAL})|{_IN_LINE}(?=\x20{{0,9}}[\t\r\n]\s{{0,9}}{_IN_LINE})"
#: A number of 7 to 19 digits that may be broken over lines.
LOOSE_NUMBER = rf"(?<![0-9A-Za-z.@+(-])(?:{_LISTED}|[+(]{{0,2}}[0-9][\s().0-9-]{{5,40}}[0-9])(?![0-9A-Za-z@-])"

TELEPHONE = r"^\+?[0-9]{0,3}[\s.-]*\(?[0-9]{3}\)?[\s.-]*[0-9]{3}[\s.-]*[0-9]{4}$|^[0-9]{3}-[0-9]{4}$"
CALLING_CODE = r"^\+(1|7|20|27|3[0-4]|36|39|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-5]|98)[^0-9]"
CARD_ISSUER = r"^(4[0-9]{15}|5[1-5][0-9]{14}|3[47][0-9]{13}|6011[0-9]{12})$"
DATE = r"(^|[^0-9])(19|20)[0-9]{2}[-.][01]?[0-9][-.][0-3]?[0-9]([^0-9]|$)|[0-3]?[0-9][-.][01]?[0-9][-.](19|20)[0-9]{2}"
PERSONAL_WORDS = r"(phone|tel|call|mobile|fax|whatsapp|contact|card|visa|mastercard|ssn|passport|iban)[^a-z]{0,12}$"
OTHER_WORDS = r"(isbn|issn|version|license|page|order|invoice|chapter|section|part|item|model|room)[^a-z]{0,12}$"

#: Least probability of a number that counts as personal.
CERTAIN = 0.9
LABELERS = ("telephone", "gazetteer", "words", "check_digit")
FEATURES = ("digits", "sign", "groups", "before")
SPAN = "struct<start:int,end:int,value:string,before:string>"


def spans_of(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: ``start``, ``end`` (exclusive, in
    characters), ``value`` and the 24 characters ``before``.

    Spark's functions give the matches and the pieces between them; their
    lengths add up to the positions.
    """
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"), F.lower(F.right(gap, F.lit(24))).alias("before")),
    )

    def add(found: Column, piece: Column) -> Column:
        start = found["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"), piece["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(found["spans"], F.array(span)).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    matched = F.filter(pieces, lambda piece: piece["value"].isNotNull())
    return F.aggregate(matched, nothing, add, lambda found: found["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    doubled = F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    each = F.transform(
        F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""),
        lambda d, i: F.when(i % 2 == 1, F.get(doubled, d.cast("int"))).otherwise(d.cast("int")),
    )
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


_VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))),
    "card": lambda value: F.length(_digits(value)).between(12, 19) & passes_luhn(_digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}
_HINT = {"email": lambda t: t.contains("@"), "phone": lambda t: t.contains("+")}


def _valid_spans(text: Column, kind: str) -> Column:
    return F.filter(spans_of(text, PATTERNS[kind]), lambda span: _VALID[kind](span["value"]))


def _with_exact_spans(documents: DataFrame) -> DataFrame:
    """``documents`` with an array column ``found <kind>`` for each kind."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")
    columns = {}
    for kind in KINDS:
        hint = _HINT.get(kind, lambda t: t.rlike("[0-9]"))(text)
        columns[f"found {kind}"] = F.when(hint, _valid_spans(text, kind)).otherwise(none)
    return documents.withColumns(columns)


def _with_numbers(documents: DataFrame) -> DataFrame:
    """Rows of ``_with_exact_spans`` with ``numbers``: the loose numbers that
    touch no exact span, with their votes and features."""
    text = F.coalesce("text", F.lit(""))
    exact = F.concat(*(F.col(f"found {kind}") for kind in KINDS))

    def free(span: Column) -> Column:
        apart = ~F.exists(exact, lambda e: (e["start"] < span["end"]) & (span["start"] < e["end"]))
        return F.length(_digits(span["value"])).between(7, 19) & apart

    def described(span: Column) -> Column:
        value, before, digits = span["value"], span["before"], _digits(span["value"])
        yes, no, abstain = F.lit(1), F.lit(0), F.lit(None).cast("int")
        count = F.length(digits)
        words = F.when(before.rlike(PERSONAL_WORDS), yes).when(before.rlike(OTHER_WORDS), no).otherwise(abstain)
        votes = (
            F.when(value.rlike(TELEPHONE) & ~value.rlike(DATE), yes).otherwise(no),
            F.when(value.rlike(CALLING_CODE) | digits.rlike(CARD_ISSUER), yes).when(value.rlike(DATE), no).otherwise(abstain),
            words,
            F.when(count >= 12, F.when(passes_luhn(digits), yes).otherwise(no)).otherwise(abstain),
        )
        groups = F.least(F.size(F.split(F.trim(F.regexp_replace(value, "[^0-9]+", " ")), " ")), F.lit(6))
        features = (count, value.startswith("+"), groups, F.coalesce(words, F.lit(-1)))
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.when(count >= 16, F.lit("card")).otherwise(F.lit("phone")).alias("kind"),
            *(v.alias(n) for n, v in zip(LABELERS, votes)),
            *(F.concat(F.lit(f"{n}="), v.cast("string")).alias(n) for n, v in zip(FEATURES, features)),
        )

    numbers = F.transform(F.filter(spans_of(text, LOOSE_NUMBER), free), described)
    return documents.withColumn("numbers", F.when(text.rlike("[0-9]"), numbers))


def estimate_labels(votes: dict[tuple[int | None, ...], int], rounds: int = 50) -> dict[tuple[int | None, ...], float]:
    """Probability that a span is personal for every pattern of votes.

    Expectation maximisation: the probabilities say how often each labeler
    votes yes and no on either class, and these rates the probabilities.  The
    share of yes among the votes starts it.
    """
    share = lambda pattern: (sum(v for v in pattern if v is not None) + 0.5) / (sum(v is not None for v in pattern) + 1)
    personal = {pattern: share(pattern) for pattern in votes}
    for _ in range(rounds):
        cast: dict = defaultdict(lambda: 1.0)
        sizes = [1.0, 1.0]
        for pattern, count in votes.items():
            for truth, weight in enumerate((1 - personal[pattern], personal[pattern])):
                sizes[truth] += count * weight
                for labeler, vote in enumerate(pattern):
                    cast[truth, labeler, vote] += count * weight
        for pattern in votes:
            odds = math.log(sizes[1] / sizes[0])
            for labeler, vote in enumerate(pattern):
                if vote is not None:
                    rate = [cast[t, labeler, vote] / (cast[t, labeler, 0] + cast[t, labeler, 1]) for t in (0, 1)]
                    odds += math.log(rate[1] / rate[0])
            personal[pattern] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return personal


def train_classifier(examples: Iterable[tuple[tuple[str, ...], float, int]]) -> dict[str, float]:
    """Naive Bayes log odds of every feature value, and of ``""`` the prior,
    from ``(features, probability, count)``."""
    weights = {"": [1.0, 1.0]}
    for features, probability, count in examples:
        for name in ("", *features):
            pair = weights.setdefault(name, [1.0, 1.0])
            pair[0] += count * (1 - probability)
            pair[1] += count * probability
    prior = math.log(weights[""][1] / weights[""][0])
    return {name: math.log(yes / no) - (prior if name else 0) for name, (no, yes) in weights.items()}


def learn(documents: DataFrame) -> dict[str, float]:
    """Classifier weights for the loose numbers of ``documents``; none if
    there are no such numbers."""
    numbers = _with_numbers(_with_exact_spans(documents.select("text"))).select(F.explode("numbers").alias("n")).select("n.*")
    rows = numbers.groupBy(*LABELERS, *FEATURES).count().collect()
    votes: dict = defaultdict(int)
    for r in rows:
        votes[tuple(r[n] for n in LABELERS)] += r["count"]
    personal = estimate_labels(votes)
    return train_classifier((tuple(r[n] for n in FEATURES), personal[tuple(r[n] for n in LABELERS)], r["count"]) for r in rows) if rows else {}


def find_personal_data(documents: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``documents`` with ``exact_spans`` and ``all_spans``: arrays of
    ``(start, order, end, kind)`` in the order of their start, then of
    ``KINDS``; positions count characters and ``end`` is exclusive.

    ``all_spans`` adds the numbers that the classifier calls personal.  NULL
    and empty texts have no spans.  Every row is judged by its own text, so
    repeated rows have the same spans.  Columns of ``documents`` may have any
    names; those named like the two new ones give way to them.
    """
    found = _found(_held(documents), weights)
    kept = (F.col("row")[c].alias(c) for c in documents.columns if c not in ("exact_spans", "all_spans"))
    return found.select(*kept, "exact_spans", "all_spans")


def _held(documents: DataFrame) -> DataFrame:
    """``text`` beside the whole ``row``, so that no column is in the way."""
    return documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), "text")


def _found(documents: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``documents`` with the two arrays of spans; it has no other columns than
    ``row`` and ``text``."""

    def placed(kind: str):
        order = F.lit(KINDS.index(kind)).alias("order")
        return lambda s: F.struct(s["start"].alias("start"), order, s["end"].alias("end"), F.lit(kind).alias("kind"))

    found = _with_exact_spans(documents)
    exact = F.concat(*(F.transform(f"found {kind}", placed(kind)) for kind in KINDS))
    more = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    if weights:
        found = _with_numbers(found)
        table = F.create_map(*(F.lit(x) for name, weight in sorted(weights.items()) for x in (name, weight)))
        odds = lambda n: reduce(lambda total, f: total + F.coalesce(F.try_element_at(table, n[f]), F.lit(0.0)), FEATURES, F.lit(weights[""]))
        sure = F.filter("numbers", lambda n: odds(n) >= math.log(CERTAIN / (1 - CERTAIN)))
        named = lambda n: F.when(n["kind"] == "card", placed("card")(n)).otherwise(placed("phone")(n))
        more = F.coalesce(F.transform(sure, named), more)
    return found.withColumns({"exact_spans": F.array_sort(exact), "all_spans": F.array_sort(F.concat(exact, more))}).select(
        *documents.columns, "exact_spans", "all_spans"
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with ``<kind>`` in place of every span; of overlapping spans
    the first counts, and what it leaves of the next is removed too."""

    def add(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        tag = F.when(span["start"] >= done["at"], F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], between, tag).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    finish = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, finish)).otherwise(text)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind in
    angle brackets; ``n_chars``, where there is one, follows the new text.
    All other columns, whatever their names, and repeated rows stay."""
    found = _found(_held(documents), learn(documents)).withColumn("text", masked(F.col("text"), F.col("all_spans")))
    columns = {c: F.col("row")[c] for c in documents.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.size("all_spans") > 0, length).otherwise(columns["n_chars"])
    return found.select(*(column.alias(name) for name, column in columns.items()))
