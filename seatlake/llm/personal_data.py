"""Personal data in texts: fixed formats first, then identifiers found by their context.

Mail addresses, IP addresses, card numbers and phone numbers are found by
pattern and checked (ranges, digit counts, Luhn sum). They then serve as seeds for
a bootstrapped search: the word before an identifier is a lexical pattern, and
patterns and values form a graph. A pattern is as trustworthy as the values it
introduces, and a value speaks for a pattern as far as another pattern is trusted
with it; a few rounds of scoring carry the trust from the seeds to other values. Whatever else a trusted pattern introduces
(a number with a wrong check digit, an account name) is reported as kind ``id``.
Candidates are whole tokens that hold a digit or an inner hyphen, dot or underscore,
and groups of digits with single spaces between them. A name of letters only is not
told from a word and not found.

Everything is column expressions, joins and aggregates. The graph holds distinct
(word, value) pairs, so a word that precedes a third of all numbers is summed
before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlake.llm.tables import written

KINDS = ("email", "ip", "card", "phone", "id")
#: Rounds of scoring; trust reaches values so many patterns away from a seed.
ROUNDS = 3
#: Trust from which a pattern reveals identifiers.
TRUSTED = 0.8
#: Untrusted values that every pattern is held to have introduced besides those seen, so that one seed proves little.
DOUBT = 1.0
#: Characters before a value that are searched for its pattern.
CONTEXT = 60
#: Matches of a text that are worked on together, so that the time for a text with very many grows with their number.
CHUNK = 256

SPAN = "array<struct<start:int,end:int,value:string>>"


@dataclass(frozen=True)
class Format:
    """A kind with its pattern, and a cheap pattern without which a text cannot hold it."""

    kind: str
    pattern: str
    hint: str


# A match can only begin where its run of characters begins or the last match ended (\G);
# saying so, and never giving characters back, keeps long runs from being scanned again and again.
FORMATS = (
    Format("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Format("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    # Shorter runs of digits are no card numbers and hide none.
    Format("card", r"[0-9](?:[\x20-]?+[0-9]){13,}+", r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]"),
    Format("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
    Format(
        "id",
        r"(?<![A-Za-z0-9])(?<![A-Za-z0-9][._-])(?=[A-Za-z]*+(?:[0-9]|[._-][A-Za-z0-9]))(?:"
        # Account numbers in groups of four after a country and two check digits.
        r"[A-Z]{2}[0-9]{2}(?:\x20[A-Z0-9]{4}){2,7}+(?:\x20[A-Z0-9]{1,3}(?![A-Za-z0-9]))?+(?![A-Za-z0-9])"
        r"|[0-9]++(?![A-Za-z])(?:[\x20._-][0-9]++(?![A-Za-z]))*+(?:[._-][A-Za-z0-9]++)*+"
        r"|[A-Za-z0-9]++(?:[._-][A-Za-z0-9]++)*+)",
        r"[0-9]|[A-Za-z][._-][A-Za-z]",
    ),
)


def chunks(items: Column) -> Column:
    """An array cut into arrays of ``CHUNK`` items, the last one shorter."""
    def cut(every: Column) -> Column:
        last = F.greatest(F.floor((F.size(every) - 1) / CHUNK), F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(every, k * CHUNK + 1, CHUNK))

    return computed_once(items, cut)


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is not computed anew for every item that ``use`` looks at."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, form: Format) -> Column:
    """Leftmost matches that do not overlap, with positions in code points (end exclusive)."""
    step = rf"(?s)\G(.*?)({form.pattern})"
    # \G in the pattern itself means the end of the last match, which is where the gap before this one starts.
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(step), F.lit(0)).alias("a"), F.regexp_extract_all(text, F.lit(step), F.lit(2)).alias("b"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def place(start: Column, end: Column, value: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def add_match(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part["a"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(place(end - F.length(part["b"]), end, part["b"]))).alias("spans"))

    def add_chunk(state: Column, chunk: Column) -> Column:
        moved = F.transform(chunk["spans"], lambda s: place(state["at"] + s["start"], state["at"] + s["end"], s["value"]))
        return F.struct((state["at"] + chunk["at"]).alias("at"), F.concat(state["spans"], moved).alias("spans"))

    found = F.aggregate(F.transform(chunks(parts), lambda chunk: F.aggregate(chunk, none, add_match)), none, add_chunk)["spans"]
    return F.when(text.rlike(form.hint), found).otherwise(none["spans"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return ~value.rlike(r"(?:^|\.)0*(?:25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}|[1-9][0-9]{3,})(?:\.|$)")
    if kind == "card":
        return F.length(digits(value)).between(14, 19) & F.call_function("luhn_check", digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return F.lit(True)


def pattern_before(text: Column, start: Column) -> Column:
    """The last word before a position, lower-cased; empty if there is none near."""
    before = F.substring(text, F.greatest(start - CONTEXT + 1, F.lit(1)), F.least(start, F.lit(CONTEXT)))
    return F.lower(F.regexp_extract(before, r"(\p{L}+)[^\p{L}]*$", 1))


def apart_from(found: Column, others: Column) -> Column:
    """The spans of ``found``, in order and without overlaps, that overlap none of ``others``."""
    def check(chunk: Column) -> Column:
        start, end = F.get(chunk, F.lit(0))["start"], F.get(chunk, F.size(chunk) - 1)["end"]
        near = F.filter(others, lambda o: (o["start"] < end) & (start < o["end"]))
        return computed_once(near, lambda near: F.filter(chunk, lambda s: ~F.exists(near, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))))

    return F.flatten(F.transform(chunks(found), check))


def with_patterns(text: Column, found: Column, seed: bool) -> Column:
    """Spans, in order, with the pattern before each of them."""
    def look(chunk: Column) -> Column:
        # Positions in a text are found by counting from its start, so each chunk gets its own piece.
        before = F.greatest(F.get(chunk, F.lit(0))["start"] - CONTEXT, F.lit(0))
        piece = F.substring(text, before + 1, F.get(chunk, F.size(chunk) - 1)["start"] - before)
        return computed_once(piece, lambda piece: F.transform(chunk, lambda s: F.struct(
            s["start"], s["end"], s["value"], pattern_before(piece, s["start"] - before).alias("pattern"), F.lit(seed).alias("seed")
        )))

    return F.flatten(F.transform(chunks(found), look))


def format_spans(found: Column) -> Column:
    """``kind:start:end`` by start, then kind in the order of ``KINDS``, joined by commas."""
    named = F.transform(
        F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["kind"], s["end"]))),
        lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"]),
    )
    return F.array_join(named, ",")


def trusted_patterns(edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``pattern, trust`` of the patterns trusted to introduce identifiers, from ``pattern, value, seed``."""
    edges = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = edges.groupBy("pattern").agg((F.sum("score") / (F.count(F.lit(1)) + DOUBT)).alias("trust"))
        told = edges.drop("score").join(patterns, "pattern")
        told = told.join(told.groupBy("value").agg(F.max(F.struct("trust", "pattern")).alias("best")), "value")
        # A pattern learns nothing of a value from itself, only from the best of the others.
        second = told.where("pattern != best.pattern").groupBy("value").agg(F.max("trust").alias("second"))
        others = F.when(F.col("pattern") != F.col("best.pattern"), F.col("best.trust")).otherwise(F.coalesce("second", F.lit(0.0)))
        edges = written(
            told.join(second, "value", "left").select("pattern", "value", "seed", F.when(F.col("seed"), 1.0).otherwise(others).alias("score")),
            "identifier-graph",
        )
    return patterns.where(F.col("trust") >= TRUSTED)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``, one row per row of ``docs``.

    The counts and the digest cover the fixed formats; ``spans`` also lists the
    identifiers found by context that overlap none of them. A null text holds
    nothing. Repeated rows each get their result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id"), text.alias("text"), *[
        F.filter(spans(text, form), lambda s: valid(form.kind, s["value"])).alias(form.kind) for form in FORMATS
    ])
    base = F.array_sort(F.concat(*[
        F.transform(form.kind, lambda s: F.struct(s["start"], F.lit(k).alias("kind"), s["end"], s["value"])) for k, form in enumerate(FORMATS[:-1])
    ]))
    rows = rows.withColumn("base", base).withColumn("others", apart_from(F.col("id"), F.col("base")))
    rows = written(rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        *[F.size(form.kind).cast("long").alias(f"n_{form.kind}") for form in FORMATS[:-1]],
        F.transform("base", lambda s: F.struct(s["start"], s["kind"], s["end"])).alias("base"),
        F.concat(with_patterns(F.col("text"), F.col("base"), True), with_patterns(F.col("text"), F.col("others"), False)).alias("values"),
    ), "identifiers")

    values = rows.where(F.size("values") > 0).select("row", F.inline("values")).where("pattern != ''")
    edges = values.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    revealed = (
        values.where("NOT seed").join(trusted_patterns(edges), "pattern").groupBy("row")
        .agg(F.collect_list(F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")).alias("more"))
    )
    return rows.join(revealed, "row", "left").select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone",
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more"))).alias("spans"),
    )
