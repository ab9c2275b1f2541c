"""Personal data in documents: e-mail and IP addresses, card and phone numbers.

Strict patterns find the certain spans.  Looser ones find candidates such as
phone numbers without a country code or addresses written "name (at) host".
Three weak labelers vote on each candidate: its format, a gazetteer of given
names and the words before it.  Expectation-maximisation over the counts of
vote patterns estimates how reliable each labeler is, a logistic classifier is
trained on the resulting probabilities, and candidates that it accepts join the
certain spans.

All work on texts is done by Spark SQL expressions.  The patterns are written
so that a search takes time in proportion to the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")

# A match of the first two can only start at the start of a run of its
# characters or where the match before ended.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A character without which a text has no match.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}

LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++"
             r"(?:\x20?(?:[\[(]dot[\])]|\.)\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+().-])\(?[2-9][0-9]{2}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
}

OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# Frequent given names; a name shortly before a candidate speaks for it.
GIVEN_NAMES = ("anna", "carlos", "david", "elena", "hans", "james", "jean", "john", "jose", "julia", "laura", "marie",
               "maria", "mary", "michael", "peter", "robert", "sarah", "sophie", "thomas")
# Words before contact data, and words before other numbers.
CONTACT_WORDS = ("call", "cell", "contact", "email", "fax", "mail", "mobile", "phone", "reach", "tel", "text", "write")
OTHER_WORDS = ("article", "build", "invoice", "isbn", "item", "lot", "order", "part", "ref", "serial", "version")

CONTEXT = 40
LABELERS = ("format", "names", "context")
SPAN = "array<struct<kind:int,start:int,end:int>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.length(_digits(match)).between(13, 19) & passes_luhn(_digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _located(text: Column, pattern: str, found: Column) -> Column:
    """Array of (start, end, match, before) for the matches of ``pattern``."""
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.struct(F.length(g).alias("size"), F.right(g, F.lit(CONTEXT)).alias("tail")))
    steps = F.arrays_zip(gaps.alias("gap"), found.alias("match"))
    none = F.expr("cast(array() as array<struct<start:int,end:int,match:string,before:string>>)")

    def step(seen: Column, s: Column) -> Column:
        start = seen["at"] + s["gap"]["size"]
        end = start + F.coalesce(F.length(s["match"]), F.lit(0))
        new = F.struct(start.alias("start"), end.alias("end"), s["match"].alias("match"), s["gap"]["tail"].alias("before"))
        return F.struct(end.alias("at"), F.when(s["match"].isNull(), seen["spans"]).otherwise(F.array_append(seen["spans"], new)).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]).otherwise(none)


def _near(words: tuple[str, ...]) -> str:
    return rf"(?i)\b(?:{'|'.join(words)})\b"


def _candidate(kind: str, c: Column) -> Column:
    """A loose match with its labelers' votes: 1 for, 0 against, -1 none."""
    if kind == "phone":
        good = F.length(_digits(c["match"])) == 10
        good = good & F.substring(_digits(c["match"]), 4, 1).between("2", "9")
    else:
        good = c["match"].rlike(r"(?i)[a-z]{2,}$")
    context = F.when(c["before"].rlike(_near(CONTACT_WORDS)), 1).when(c["before"].rlike(_near(OTHER_WORDS)), 0).otherwise(-1)
    return F.struct(F.lit(KINDS.index(kind)).alias("kind"), c["start"].alias("start"), c["end"].alias("end"),
                    good.cast("int").alias("format"), F.when(c["before"].rlike(_near(GIVEN_NAMES)), 1).otherwise(-1).alias("names"),
                    context.alias("context"), c["match"].rlike(r"[(\[]").cast("int").alias("brackets"))


def with_matches(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with ``base`` (certain spans by kind and start) and
    ``candidates`` (loose matches that touch none of them)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = {}
    for kind, pattern in STRICT.items():
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        found[f"strict_{kind}"] = F.when(text.contains(NEEDS[kind]), matches) if kind in NEEDS else matches
    written = text.contains("(at)") | text.contains("[at]")
    found["loose_email"] = F.when(written, F.regexp_extract_all(text, F.lit(LOOSE["email"]), F.lit(0)))
    found["loose_phone"] = F.regexp_extract_all(text, F.lit(LOOSE["phone"]), F.lit(0))
    rows = docs.withColumns(found)

    def strict(kind: str) -> Column:
        spans = F.filter(_located(text, STRICT[kind], F.col(f"strict_{kind}")), lambda s: _valid(kind, s["match"]))
        return F.transform(spans, lambda s: F.struct(F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    def loose(kind: str) -> Column:
        return F.transform(_located(text, LOOSE[kind], F.col(f"loose_{kind}")), lambda s: _candidate(kind, s))

    rows = rows.withColumns({"base": F.concat(*map(strict, STRICT)), "loose": F.concat(*map(loose, LOOSE))})
    free = lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    return rows.withColumn("candidates", F.filter("loose", free)).drop("loose", *found)


@dataclass(frozen=True)
class SpanModel:
    """Logistic classifier of candidates, and the reliabilities it was trained with."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0
    reliability: dict[str, float] = field(default_factory=dict)

    def accepts(self, c: Column) -> Column:
        """Whether candidate ``c`` is personal data with a probability above one half."""
        score = F.lit(self.bias)
        for name, weight in self.weights.items():
            score = score + F.lit(weight) * (F.when(c[name] < 0, 0.0).otherwise(c[name] * 2.0 - 1.0) if name in LABELERS else c[name])
        return score > 0


def fit(patterns: list[dict[str, int]], steps: int = 200, prior: float = 0.5) -> SpanModel:
    """Train on the counts (``n``) of vote patterns, of which there are at most
    a few dozen however many candidates they count."""
    total = sum(p["n"] for p in patterns)
    if not total:
        return SpanModel()
    right = dict.fromkeys(LABELERS, 0.8)
    share, belief = prior, [0.5] * len(patterns)
    for _ in range(steps):
        for i, p in enumerate(patterns):
            yes, no = share, 1 - share
            for name in LABELERS:
                if p[name] >= 0:
                    yes *= right[name] if p[name] else 1 - right[name]
                    no *= 1 - right[name] if p[name] else right[name]
            belief[i] = yes / (yes + no)
        # One imagined vote each way keeps all estimates inside 0 and 1.
        share = (1 + sum(b * p["n"] for b, p in zip(belief, patterns))) / (2 + total)
        for name in LABELERS:
            voted = [(b if p[name] else 1 - b, p["n"]) for b, p in zip(belief, patterns) if p[name] >= 0]
            right[name] = min(0.99, max(0.5, (4 + sum(b * n for b, n in voted)) / (5 + sum(n for _, n in voted))))
    names = [*LABELERS, "brackets"]
    value = [[(0.0 if p[n] < 0 else p[n] * 2.0 - 1.0) if n in LABELERS else p[n] for n in names] for p in patterns]
    weights, bias = [0.0] * len(names), 0.0
    for _ in range(steps * 5):
        slope, level = [0.01 * w for w in weights], 0.0
        for x, p, b in zip(value, patterns, belief):
            off = (1 / (1 + math.exp(-bias - sum(w * v for w, v in zip(weights, x)))) - b) * p["n"] / total
            level += off
            slope = [s + off * v for s, v in zip(slope, x)]
        weights, bias = [w - s for w, s in zip(weights, slope)], bias - level
    return SpanModel(dict(zip(names, weights)), bias, right)


def train(matches: DataFrame) -> SpanModel:
    """Fit the classifier on the ``candidates`` of all documents."""
    votes = matches.select(F.explode("candidates").alias("c")).groupBy(*[F.col(f"c.{n}").alias(n) for n in (*LABELERS, "brackets")])
    return fit([r.asDict() for r in votes.agg(F.count(F.lit(1)).alias("n")).orderBy(*LABELERS, "brackets").collect()])


def accepted_spans(model: SpanModel) -> Column:
    """Certain spans and accepted candidates, by kind and start."""
    chosen = F.transform(F.filter("candidates", model.accepts), lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return F.array_sort(F.concat("base", chosen if model.weights else F.expr(f"cast(array() as {SPAN})")))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, spans) for every document: arrays of (kind, start, end), with
    kind an index into ``KINDS``, in code points, end exclusive.

    Null and empty texts have no spans.  ``base`` holds the certain spans,
    ``spans`` also the accepted candidates.  The matches are checkpointed, so
    every text is searched once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    matches = with_matches(rows, "text").drop("text").checkpoint()
    return matches.select(F.col("id").alias(id_col), "base", accepted_spans(train(matches)).alias("spans"))


def count_kind(spans: str, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def span_list(spans: str) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as ``<email>``.

    Overlapping spans are replaced together, named after the one that starts
    first.  Null texts stay null; all columns are kept.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text"))
    model = train(with_matches(rows.select("text"), "text"))
    found = with_matches(rows, "text").withColumn("spans", F.array_sort(F.transform(accepted_spans(model), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))))
    kinds = F.array(*[F.lit(f"<{k}>") for k in KINDS])

    def replace(seen: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), seen["at"] + 1, s["start"] - seen["at"])
        more = F.when(s["start"] >= seen["at"], F.concat(seen["parts"], F.array(gap, F.get(kinds, s["kind"])))).otherwise(seen["parts"])
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), more.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    rest = lambda seen: F.concat(F.array_join(seen["parts"], ""), F.substring(F.col("text"), seen["at"] + 1, F.length("text")))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, replace, rest)).otherwise(F.col("text"))
    return found.withColumn("clean", clean).select(*[(F.col("clean") if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns])
