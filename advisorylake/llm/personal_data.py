"""Personal data in texts: fixed rules, and boosted trees for what the rules miss.

The rules know one spelling of each kind, and take whole runs of characters: a
phone number without its country code, a card number of 13 to 15 digits, an IPv6
address, or two card numbers in a row fail them. Generators of looser patterns
propose such spans as well. Boosted trees judge them by format and context. They
learn from spans whose case is clear: those that a rule confirms, those whose
number format, check digit or announcing word speaks for the kind, and those
where these speak against it. Unclear spans teach nothing. A threshold for each
kind keeps the wanted precision on held-out spans.

Everything runs on columns of the document's own row; only counts of equal spans are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advisorylake.llm.common import read, staged

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98

# Runs are matched as a whole and only from their start, so long ones take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"
CARD = r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
RULES = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}

HEX = "[0-9A-Fa-f]{1,4}"
#: Looser patterns by kind; their spans may overlap.
GENERATORS = (
    ("email", r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)++"),
    ("ip", r"[0-9](?<![0-9][0-9])(?<![0-9][.\]][0-9])[0-9]{0,2}+(?:(?:\.|\[\.\])[0-9]{1,3}+){3}(?!\.?[0-9])"),
    ("ip", rf"(?<![\p{{L}}0-9:._]){HEX}(?:(?::{HEX}){{7}}|(?::{HEX}){{0,5}}::(?:{HEX}(?::{HEX}){{0,5}})?)(?![\p{{L}}0-9:_])"),
    ("card", r"[0-9](?<![0-9][0-9])(?:[0-9]{12,18}+|[0-9]{3}(?:[ -][0-9]{4}){3}|[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5}"
             r"|[0-9]{3}(?:[ -][0-9]{3}){3})(?![0-9])"),
    ("phone", r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"),
    ("phone", r"[(0-9](?<![0-9+][(0-9])(?<![0-9]\.[(0-9])(?:[0-9](?:[ .-][0-9]{2}){4}"
              r"|[0-9]{1,4}[) ./-]{0,2}[0-9]{2,4}[ .-]?[0-9]{2,4})(?![0-9])"),
)
#: Words that announce a kind, and words that announce other numbers.
WORDS = {
    "email": "e-?mail|mail|courriel|correo",
    "ip": "ip|ipv4|ipv6|host|server|ip[ -]address|ip-adresse",
    "card": "(?:credit|debit) ?card|card|visa|mastercard|amex|american express|diners|carte|(?:kredit)?karte|kartennummer|tarjeta",
    "phone": "tel|t[eé]l[eé]phone|telefon|telefonnummer|tel[eé]fono|phone|mobile?|m[oó]vil|portable|handy|handynummer|cell|call|fax",
}
OTHER_WORDS = r"order|invoice|isbn|issn|ean|version|ref|serial|ticket|bestell\p{L}*|rechnung\p{L}*|artikel\p{L}*|commande|facture|pedido|factura"
#: Card numbers of 13 to 15 digits that issuers give out.
SHORT_CARD = r"^(?:3[47][0-9]{13}|(?:2131|1800)[0-9]{11}|3(?:0[0-5]|[689][0-9])[0-9]{11}|4[0-9]{12})$"
#: An area code in brackets that isn't a year, or three groups as written in North America.
AREA_CODE = r"^(?:\((?!(?:19|20)[0-9]{2}\))[0-9]{2,5}\)|[2-9][0-9]{2}([ .-])[2-9][0-9]{2}\1[0-9]{4}$)"
DATE = r"^(?:[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{2,4}|[0-9]{4}([./-])[0-9]{2}\2[0-9]{2})$"
SPAN = "array<struct<kind: int, start: int, end: int>>"


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as one SQL expression over a span's features ``c.f``, and each kind's threshold."""

    score: str = "0D"
    thresholds: dict[str, float] = field(default_factory=dict)


def located(text: Column, found: Column, pattern: str) -> Column:
    """Start (from 0, in characters) and value of each match in ``found``, from the lengths between matches."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, value: string>>").alias("out"))

    def add(done: Column, x: Column) -> Column:
        at = done["at"] + x["gap"]
        match = F.struct(at.alias("start"), x["value"].alias("value"))
        return F.struct((at + F.length(x["value"])).alias("at"), F.concat(done["out"], F.array(match)).alias("out"))

    pairs = F.zip_with(gaps, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.aggregate(F.filter(pairs, lambda x: x["value"].isNotNull()), start, add, lambda done: done["out"])


def matches(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """``docs`` with a column for each pattern: the start and value of its matches in ``text``."""
    needs = lambda p: F.contains("text", F.lit("@" if "@" in p else "+" if p.startswith(r"\+") else ""))
    raw = docs.withColumns({
        f"raw_{n}": F.when(needs(p), F.regexp_extract_all("text", F.lit(p), F.lit(0))) for n, p in patterns.items()
    })
    return raw.withColumns({
        n: F.when(F.size(f"raw_{n}") > 0, located(F.col("text"), F.col(f"raw_{n}"), p)).otherwise(
            F.array().cast("array<struct<start: int, value: string>>")
        )
        for n, p in patterns.items()
    }).drop(*(f"raw_{n}" for n in patterns))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check; without digits they don't."""
    turned = F.reverse(digits(value))

    def add(total: Column, i: Column) -> Column:
        d = F.substring(turned, i, F.lit(1)).try_cast("int")
        return total + F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    total = F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(turned), F.lit(1))), F.lit(0), add)
    return F.coalesce(total % 10 == 0, F.lit(False))


def valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's rule is kept."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return luhn(value)
    return F.length(digits(value)).between(8, 15) if kind == "phone" else F.lit(True)


def span(kind: str, match: Column) -> Column:
    end = match["start"] + F.length(match["value"])
    return F.struct(F.lit(KINDS.index(kind)).alias("kind"), match["start"].alias("start"), end.alias("end"))


def announced(before: Column, words: str) -> Column:
    """Whether the text ``before`` a span ends in one of ``words``, or in one and 'number'."""
    return before.rlike(rf"(?i)(?<!\p{{L}})(?:{words})(?:[^\p{{L}}0-9]+(?:number|nummer|n[uú]m[eé]ro|nr|no|is))?[^\p{{L}}0-9]*$")


def facts(kind: str, match: Column) -> Column:
    """A match with its surroundings, and what its format says ``for_it`` and ``against`` it."""
    value = match["value"]
    before = F.substring(F.col("text"), F.greatest(match["start"] - 23, F.lit(1)), F.least(match["start"], F.lit(24)))
    after = F.substring(F.col("text"), match["start"] + F.length(value) + 1, F.lit(3))
    n, word = F.length(digits(value)), announced(before, WORDS[kind])
    for_it, against = F.lit(True), F.lit(False)
    if kind == "ip":
        # A short IPv6 address without a digit may as well be a name in a program.
        plain = F.regexp_replace(value, r"[\[\]]", "")
        for_it = F.when(F.contains(value, F.lit(":")), n > 0).otherwise(valid("ip", plain))
        against = ~for_it
    elif kind == "card":
        for_it = luhn(value) & ((n >= 16) | digits(value).rlike(SHORT_CARD) | word)
        against = ~for_it & ~luhn(value)
    elif kind == "phone":
        national = (value.rlike(AREA_CODE) & n.between(7, 13)) | (value.rlike("^0[0-9]{1,4}[ ./-]") & n.between(9, 12))
        marked = (value.startswith("+") & n.between(8, 15)) | (national & ~announced(before, OTHER_WORDS))
        date = value.rlike(DATE)
        for_it = marked | (word & n.between(7, 15) & ~date)
        # Up to eight digits in one group, without a leading zero, have no room for an area code.
        against = ~for_it & (date | value.rlike("^[1-9][0-9]{0,7}$") | announced(before, OTHER_WORDS))
    return F.struct(match["start"].alias("start"), value.alias("value"), before.alias("before"), after.alias("after"),
                    n.alias("n"), word.alias("word"), for_it.alias("for_it"), against.alias("against"))


def proposed(kind: str, match: Column) -> Column:
    """A proposed span with its features and label, from its ``facts``.

    The label is 1 if a rule confirms the span or its format or an announcing
    word speaks for it, 0 if they speak against it or letters touch it, and null
    if it is unclear: neither is so, or the span is part of a longer run.
    """
    value, found, before, after = match["value"], span(kind, match), match["before"], match["after"]
    joined = before.rlike("[0-9][ .()-]{0,2}$") | after.rlike("^[ .()-]{0,2}[0-9]")
    if kind == "email":
        joined = value.rlike(r"[^\x00-\x7F]")
    touched = before.rlike(r"[\p{L}0-9]$") | after.rlike(r"^[\p{L}]")
    number = lambda x: x.cast("double")
    # Of equally good splits the trees take the first feature: one that holds for spellings they haven't seen.
    features = F.array(
        number(match["for_it"]),
        number(touched),
        F.lit(float(KINDS.index(kind))),
        number(match["word"]),
        number(match["n"]),
        number(F.length(value)),
        number(F.length(F.regexp_replace(value, "[^ .-]", ""))),
    )
    confirmed = F.exists("rules", lambda b: b == found)
    label = F.when(confirmed, 1.0).when(~joined & (touched | match["against"]), 0.0).when(~joined & match["for_it"], 1.0)
    return F.struct(found["kind"].alias("kind"), found["start"].alias("start"), found["end"].alias("end"),
                    features.alias("f"), label.alias("label"))


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``rules`` (the spans that the rules confirm) and ``proposals``; text must not be null."""
    found = matches(docs, {f"rule_{k}": p for k, p in RULES.items()} | {f"loose_{i}": p for i, (_, p) in enumerate(GENERATORS)})

    def kept(kind: str) -> Column:
        return F.transform(F.filter(f"rule_{kind}", lambda m: valid(kind, m["value"])), lambda m: span(kind, m))

    def loose(i: int, kind: str) -> Column:
        return F.transform(F.transform(f"loose_{i}", lambda m: facts(kind, m)), lambda m: proposed(kind, m))

    judged = found.withColumn("rules", F.concat(*map(kept, KINDS)))
    return judged.withColumn("proposals", F.concat(*(loose(i, k) for i, (k, _) in enumerate(GENERATORS)))).select(
        *docs.columns, "rules", "proposals"
    )


def tree_sql(lines: Iterator[str]) -> str:
    """A decision tree's printed form as a nested SQL condition."""
    words = next(lines).replace("(", " ").replace(")", " ").split()
    if words[0] == "Predict:":
        return f"{words[1]}D"
    yes = tree_sql(lines)
    next(lines)
    return f"if(c.f[{words[2]}] {words[3]} {words[4]}D, {yes}, {tree_sql(lines)})"


def learn(docs: DataFrame, precision: float = PRECISION) -> SpanModel:
    """Boosted trees from the clear spans of all documents.

    Spans with the same features and label are counted and learned once, with
    their number as weight, so the trees see few rows however many documents there are.
    The spans of every fourth text are held out of the trees and find each kind's lowest
    threshold, from 0.5, with the wanted ``precision``. A kind that never reaches it isn't
    added. Where all clear spans have one label, a span's format and announcing word decide.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    texts = docs.select("text").where("text is not null")
    clear = with_spans(texts).select((F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("held_out"), F.explode("proposals").alias("c"))
    spans = staged(
        clear.where("c.label is not null").groupBy("held_out", "c.kind", "c.f", "c.label").agg(F.count("*").alias("n")),
        "personal-data-spans",
    )
    fit = spans.where("not held_out").select(array_to_vector("f").alias("features"), "label", F.col("n").cast("double").alias("n"))
    seen = fit.agg(F.count_distinct("label").alias("labels"), F.sum("n").alias("spans")).first()
    if seen.labels < 2:
        return SpanModel("if(c.f[1] > 0, 0D, c.f[0])", dict.fromkeys(KINDS, 0.5))
    # A leaf holds two spans at least; one and a half leaves room for rounding.
    least = min(1.5 / seen.spans, 0.49)
    model = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=7, weightCol="n", minWeightFractionPerNode=least).fit(fit)
    parts = [f"{w}D * {tree_sql(iter(t.toDebugString.splitlines()[1:]))}" for t, w in zip(model.trees, model.treeWeights)]
    score = f"round(1 / (1 + exp(-2 * ({' + '.join(parts)}))), 9)"
    scored = spans.where("held_out").select("kind", "label", "n", F.struct("f").alias("c")).withColumn("p", F.expr(score)).where("p >= 0.5")
    down = Window.partitionBy("kind").orderBy(F.desc("p"))
    right = F.sum(F.col("label") * F.col("n")).over(down) / F.sum("n").over(down)
    reached = F.min(F.when(F.col("right") >= precision, F.col("p"))).alias("reached")
    thresholds = dict.fromkeys(KINDS, 0.5)
    for r in scored.withColumn("right", right).groupBy("kind").agg(reached, F.min("p").alias("lowest")).collect():
        thresholds[KINDS[r.kind]] = 0.5 if r.reached == r.lowest else r.reached
    return SpanModel(score, {k: t for k, t in thresholds.items() if t is not None})


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with ``rules`` and ``spans``: kind (its place in KINDS), start and end of personal data.

    Positions count characters from 0, the end is exclusive. ``spans`` holds the
    spans of the rules and those that the model adds, sorted by kind and start;
    an added span that lies inside a longer one is left out.
    A null text has none. Other columns and repeated rows stay.
    """
    texts = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    lowest = " ".join(f"when {KINDS.index(k)} then {t!r}D" for k, t in model.thresholds.items()) or "when -1 then 0D"
    added = F.expr(f"transform(filter(proposals, c -> {model.score} >= case c.kind {lowest} else 2D end), c -> struct(c.kind, c.start, c.end))")
    found = with_spans(texts).withColumn("found", F.array_sort(F.array_distinct(F.concat("rules", added.cast(SPAN)))))
    longest = """filter(found, s -> array_contains(rules, s) or not exists(found, o ->
        o.start <= s.start and o.end >= s.end and o.end - o.start > s.end - s.start))"""
    return found.select("row.*", F.array_sort("rules").alias("rules"), F.expr(longest).alias("spans"))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind in brackets.

    Overlapping spans are replaced together, by the kind of the first one.
    """
    found = find_personal_data(docs, model)
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(done: Column, s: Column) -> Column:
        between = F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"])
        text = F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], between, names[s["kind"]]))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), text.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    text = F.when(F.size("spans") > 0, F.aggregate(by_start, start, replace, rest)).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*docs.columns)


def joined_spans(spans: str) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, for redaction and audits."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn(docs))
    counts = [F.size(F.expr(f"filter(rules, s -> s.kind = {i})")).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined_spans("rules"), 256).alias("base_sha256"), joined_spans("spans").alias("spans"))
