"""Personal data in texts: weak labelers vote, and their agreement trains a span classifier.

E-mail addresses, IP addresses, card and phone numbers in their strict forms
are always reported. Looser candidates (national phone numbers, written-out
e-mail addresses, card numbers and IP addresses with more numbers beside them)
are judged by four labelers: the strict pattern, lists of known prefixes and
endings, the words before the span, and its neighbouring characters. Matches of
a strict pattern with invalid numbers are judged too, but only to train on. Expectation-maximisation over the
counted vote patterns estimates how reliable each labeler is; the resulting
soft labels train a naive Bayes classifier on votes and shape, which decides
on the loose candidates. Everything runs as built-in column functions; only
vote patterns and feature weights, some hundreds of numbers, reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamenrich.llm.tables import stored, text_key, whole_text

KINDS = ("email", "ip", "card", "phone")

# Strict forms. Look-behinds and possessive repeats only spare the matcher
# starts and retreats that can't succeed; \G is the end of the match before.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?+[0-9]){13,}+"  # 14 digits at least
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
# What a text must hold for a match; cheap to look for.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": CARD, "phone": "+"}

NATIONAL = r"(?<![0-9+.(-])\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])"
WRITTEN_OUT = r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}\.[A-Za-z]{2,10}"
LOOSE = f"{NATIONAL}|{WRITTEN_OUT}"
# Numbers with enough digits after them for a card, and the first of four numbers that follow others and a dot.
CARD_START = r"(?<![0-9])[0-9](?=(?:[ -]?+[0-9]){13})"
IP_START = r"(?<=[0-9]\.)[0-9]++(?=\.[0-9]++\.[0-9]++\.[0-9])"

# Endings of addresses, issuer and country prefixes that real data starts or ends with.
KNOWN = {
    "email": r"\.(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu|it|nl|ch|at)$",
    "ip": r"^(?!0|127\.|22[4-9]\.|2[3-5][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9])",
}
FOR = r"(?i)(?:mail|phone|call|tel|fax|mobile|card|visa|address|contact|reach|write to)[^.]*$"
AGAINST = r"(?i)(?:version|release|section|figure|isbn|order|page|serial|part no)[^.]*$"
CONTEXT_CHARS = 30
LABELERS = 4
ROUNDS = 30


def located(text: Column, pattern: str) -> Column:
    """Start, end (exclusive) and value of the leftmost non-overlapping matches, in code points."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(values))
    none = F.array().cast("array<struct<start: int, end: int, value: string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])


def passes(kind: str, value: Column) -> Column:
    """Whether a match of the strict pattern also has valid numbers."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = F.length(digits)
    if kind == "ip":
        return value.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})){3}$")
    if kind == "phone":
        return count.between(10, 15)
    if kind == "card":
        def checked(i: Column) -> Column:
            digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
            return F.when(digit > 9, digit - 9).otherwise(digit)

        total = F.aggregate(F.transform(F.sequence(F.lit(1), count), checked), F.lit(0), lambda a, b: a + b)
        return F.when(count.between(14, 19), total % 10 == 0).otherwise(False)
    return F.lit(True)


def inner_cards(run: Column) -> Column:
    """Valid card numbers among the numbers of a longer run of digits, such as one before an expiry date."""
    def starting(first: Column) -> Column:
        ahead = F.substring(run["value"], first["start"] + 1, F.lit(39))  # 20 digits and the characters between them
        values = F.array(*(F.regexp_extract(ahead, f"^[0-9](?:[ -]?+[0-9]){{{n - 1}}}(?![0-9])", 0) for n in range(14, 20)))
        start = run["start"] + first["start"]
        return F.transform(F.filter(values, lambda value: passes("card", value)), lambda value: F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value")))

    return F.flatten(F.transform(located(run["value"], CARD_START), starting))


def inner_ips(text: Column) -> Column:
    """Valid IP addresses that follow other numbers and a dot."""
    def starting(first: Column) -> Column:
        value = F.regexp_extract(F.substring(text, first["start"] + 1, F.lit(64)), IP, 0)
        return F.struct(first["start"].alias("start"), (first["start"] + F.length(value)).alias("end"), value.alias("value"))

    return F.filter(F.transform(located(text, IP_START), starting), lambda span: passes("ip", span["value"]))


def candidates(text: Column) -> Column:
    """All spans worth judging: start, end, kind, whether the strict form holds, votes and shape."""
    none = F.array().cast("array<struct<start: int, end: int, kind: string, strict: boolean, votes: array<int>, shape: string>>")

    def judged(span: Column, kind: Column, strict: Column, known: Column, voted: Column) -> Column:
        before = F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARS)))
        beside = F.concat(F.right(before, F.lit(1)), F.lit("|"), F.substring(text, span["end"] + 1, F.lit(1)))
        votes = F.array(
            voted,
            F.when(known, 1).otherwise(-1),
            F.when(before.rlike(FOR), 1).when(before.rlike(AGAINST), -1).otherwise(0),
            F.when(beside.rlike(r"[\p{L}\p{N}_=/\\]"), -1).otherwise(1),
        )
        shape = F.substring(F.regexp_replace(F.regexp_replace(span["value"], "[0-9]+", "9"), r"\p{L}+", "a"), 1, 12)
        return F.struct(span["start"], span["end"], kind.alias("kind"), strict.alias("strict"), votes.alias("votes"), shape.alias("shape"))

    def of_kind(kind: str) -> Column:
        sign = text.contains(SIGNS[kind]) if len(SIGNS[kind]) == 1 else text.rlike(SIGNS[kind])
        spans = F.transform(located(text, PATTERNS[kind]), lambda span: judged(
            span, F.lit(kind), passes(kind, span["value"]), span["value"].rlike(KNOWN[kind]), F.when(passes(kind, span["value"]), 1).otherwise(-1)))
        return F.when(sign, spans).otherwise(none)

    def loose(span: Column) -> Column:
        kind = F.when(span["value"].rlike("^[0-9(][0-9() .-]*$"), "phone").otherwise("email")
        known = F.when(kind == "phone", span["value"].rlike(KNOWN["phone"])).otherwise(span["value"].rlike(KNOWN["email"]))
        return judged(span, kind, F.lit(False), known, F.lit(0))

    def inner(kind: str, sign: str, spans: Column) -> Column:
        return F.when(text.rlike(sign), F.transform(spans, lambda span: judged(span, F.lit(kind), F.lit(False), span["value"].rlike(KNOWN[kind]), F.lit(0)))).otherwise(none)

    others = F.when(text.rlike(LOOSE), F.transform(located(text, LOOSE), loose)).otherwise(none)
    failed = F.filter(located(text, CARD), lambda run: ~passes("card", run["value"]))
    cards = inner("card", CARD, F.flatten(F.transform(failed, inner_cards)))
    return F.concat(*map(of_kind, KINDS), others, cards, inner("ip", IP_START, inner_ips(text)))


def soft_labels(spans: DataFrame) -> DataFrame:
    """The chance that a span of each kind and vote pattern is personal data: kind, votes, n, chance.

    Labelers are taken as independent given the truth. Counts are smoothed
    towards a labeler that is right four times in five.
    """
    counts = spans.groupBy("kind", "votes").agg(F.count("*").alias("n"))
    patterns = counts.groupBy("kind").agg(F.sort_array(F.collect_list(F.struct("votes", "n"))).alias("patterns"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def chance(votes: Column, state: Column) -> Column:
        odds = F.log(state["prior"] / (1 - state["prior"]))
        for i in range(LABELERS):
            yes, no = state["yes"][i], state["no"][i]
            odds += F.when(votes[i] == 1, F.log(yes / no)).when(votes[i] == -1, F.log((1 - yes) / (1 - no))).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))

    def improve(state: Column, _: Column) -> Column:
        weighted = F.transform("patterns", lambda p: F.struct(p["votes"].alias("votes"), (p["n"] * 1.0).alias("n"), (p["n"] * chance(p["votes"], state)).alias("w")))

        def rate(i: int, weight, start: float) -> Column:
            said_yes = total(F.transform(weighted, lambda p: F.when(p["votes"][i] == 1, weight(p)).otherwise(0.0)))
            said = total(F.transform(weighted, lambda p: F.when(p["votes"][i] != 0, weight(p)).otherwise(0.0)))
            return (said_yes + 10 * start) / (said + 10)

        personal, other = (lambda p: p["w"]), (lambda p: p["n"] - p["w"])
        return F.struct(
            ((total(F.transform(weighted, personal)) + 1) / (total(F.transform(weighted, lambda p: p["n"])) + 2)).alias("prior"),
            F.array(*(rate(i, personal, 0.8) for i in range(LABELERS))).alias("yes"),
            F.array(*(rate(i, other, 0.2) for i in range(LABELERS))).alias("no"),
        )

    start = F.struct(F.lit(0.5).alias("prior"), F.array(*[F.lit(0.8)] * LABELERS).alias("yes"), F.array(*[F.lit(0.2)] * LABELERS).alias("no"))
    fitted = patterns.withColumn("state", F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, improve))
    pattern = F.explode("patterns").alias("p")
    return fitted.select("kind", "state", pattern).select("kind", "p.votes", "p.n", chance(F.col("p.votes"), F.col("state")).alias("chance"))


def features(kind: Column, votes: Column, shape: Column) -> Column:
    """What the classifier sees of a span: every vote, and its shape."""
    return F.array(
        F.concat(kind, F.lit(" shape "), shape),
        *(F.concat(kind, F.lit(f" vote {i} "), votes[i].cast("string")) for i in range(1, LABELERS)),
    )


def weights(spans: DataFrame) -> dict[str, float]:
    """Naive Bayes weights of the span features, trained on soft labels. Shapes seen fewer than 20 times have none."""
    labels = F.broadcast(soft_labels(spans).drop("n"))  # at most 3 to the power of LABELERS rows a kind
    labelled = spans.join(labels, ["kind", "votes"])
    seen = labelled.select(F.explode(F.concat(features(F.col("kind"), F.col("votes"), F.col("shape")), F.array(F.concat("kind", F.lit(" any"))))).alias("feature"), "chance", "kind")
    sums = seen.groupBy("kind", "feature").agg(F.sum("chance").alias("yes"), F.sum(1 - F.col("chance")).alias("no"))
    sums = sums.filter((F.col("yes") + F.col("no") >= 20) | ~F.col("feature").contains(" shape "))
    rows = {(row.kind, row.feature): (row.yes + 1, row.no + 1) for row in sums.collect()}
    found = {}
    for (kind, feature), (yes, no) in rows.items():
        all_yes, all_no = rows[kind, f"{kind} any"]
        found[feature] = yes / no if feature == f"{kind} any" else (yes / all_yes) / (no / all_no)
    return found


def find(docs: DataFrame) -> DataFrame:
    """Personal data of ``docs`` (doc_id, text), one row each: doc_id, text_key, base, spans.

    Both are arrays of start, kind and end (exclusive; code points), ordered by
    start, then kind: ``base`` the strict forms, ``spans`` those and what the
    classifier adds beside them. Null texts count as empty.
    """
    text = whole_text("text")
    rows = docs.select("doc_id", text_key().alias("text_key"), text.alias("text"))
    rows = stored(rows.select("doc_id", "text_key", candidates(F.col("text")).alias("found")), "personal-data-candidates")
    ratios = weights(rows.select(F.inline("found")))
    order = {kind: i for i, kind in enumerate(KINDS)}
    table = F.create_map(*(F.lit(x) for pair in ratios.items() for x in pair)) if ratios else F.create_map().cast("map<string,double>")

    def odds(span: Column) -> Column:
        seen = F.concat(features(span["kind"], span["votes"], span["shape"]), F.array(F.concat(span["kind"], F.lit(" any"))))
        return F.aggregate(F.transform(seen, lambda feature: F.coalesce(table[feature], F.lit(1.0))), F.lit(1.0), lambda a, b: a * b)

    def ordered(spans: Column) -> Column:
        rank = lambda span: reduce(lambda case, kind: case.when(span["kind"] == kind, order[kind]), KINDS[1:], F.when(span["kind"] == KINDS[0], 0))
        ranked = F.array_sort(F.transform(spans, lambda span: F.struct(span["start"], rank(span).alias("rank"), span["end"], span["kind"])))
        return F.transform(ranked, lambda span: F.struct(span["start"], span["kind"], span["end"]))

    base = F.filter("found", lambda span: span["strict"])
    apart = lambda span, others: ~F.exists(others, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))
    # Matches of a strict pattern with invalid numbers only teach the classifier.
    added = F.filter("found", lambda span: (span["votes"][0] == 0) & apart(span, F.col("base")) & (odds(span) > 1))
    # Of candidates that overlap, the likeliest is added.
    likeliest = F.transform(F.array_sort(F.transform(added, lambda span: F.struct((-odds(span)).alias("rank"), span.alias("span")))), lambda one: one["span"])
    added = F.aggregate(likeliest, F.filter("found", lambda _: F.lit(False)), lambda taken, span: F.when(apart(span, taken), F.concat(taken, F.array(span))).otherwise(taken))
    rows = rows.withColumn("base", base)
    return rows.select("doc_id", "text_key", ordered(F.col("base")).alias("base"), ordered(F.concat("base", added)).alias("spans"))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping spans one mark stays."""
    def hide(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], between, mark).alias("text"))

    rest = lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text)))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, hide, rest)).otherwise(text)
