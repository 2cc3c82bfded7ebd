"""Personal data by bootstrapped contextual extraction.

Addresses, card and phone numbers that have a fixed form are found by expressions. They are the
seeds: the words around them are candidate patterns, and other identifier-like strings in the
same surroundings are candidate instances. Patterns are scored by the instances already trusted,
instances by their patterns, in turn, until no more are trusted; these are reported as the kind of
data that the patterns usually surround. Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import settle, text_or_empty
from tessera.llm.spans import below, bind, matches, running

# Possessive quantifiers (++) and the look at the character before a match keep the time in
# proportion to the text, however long its words; they do not change what is found.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# What may be an identifier of any kind, taken whole: numbers whose groups are joined by spaces, brackets, dots,
# hyphens or slashes, and addresses with "at" and "dot" as words. It ends with a letter, a digit or a bracket.
_AREA = r"\([0-9]++\)(?=[\x20/-]{0,3}+[0-9])"
_MORE = rf"(?:[._/-]++[0-9A-Za-z]++|(?:\x20?+[/-]?+\x20?+)(?!{IP[IP.index('[0-9]++'):]})(?:{_AREA}|[0-9]++(?![A-Za-z])))*+"
# Short numbers that stand alone are passed over, so that tables of them cost little.
_LONG = rf"(?=[A-Z]{{1,4}}+[/-]|[0-9A-Za-z]{{4}}|[0-9A-Za-z]++(?:[._/-]++[0-9A-Za-z]|\x20?+[/-]?+\x20?+(?:{_AREA}|[0-9])))"
NUMBER = rf"(?:{_AREA}|(?<![0-9A-Za-z]){_LONG}(?:[A-Z]{{1,4}}+[/-])?+[A-Za-z]*+[0-9][0-9A-Za-z]*+){_MORE}"
_AT, _DOT = (rf"\x20?+[(\[{{]\x20?+(?i:{word})\x20?+[)\]}}]\x20?+|\x20(?i:{word})\x20" for word in ("at", "dot"))
SPELLED = (r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++"
           rf"(?:(?:@|{_AT})[\p{{L}}\p{{N}}-]++(?:(?:\.|{_DOT})(?=\p{{L}})[\p{{L}}\p{{N}}-]++)++|@[\p{{L}}\p{{N}}-]++)")
NUMBERS = rf"{IP}(?![._/-]?[0-9A-Za-z])|{NUMBER}"
#: What every text with a SPELLED address has; few others do.
MAY_SPELL = rf"@|[(\[{{]\x20?(?i:at)\x20?[)\]}}]|\x20(?i:at)\x20[\p{{L}}\p{{N}}-]++(?:\.\p{{L}}|{_DOT})"
KINDS = ("email", "ip", "card", "phone")

#: Characters on either side of a place in which its surrounding words are looked for.
SIDE = 128
#: Trusted instances a pattern needs, the score from which an instance is trusted, and the part of a wrong
#: instance that one of unknown kind counts as.
SUPPORT, CONFIDENCE, DOUBT = 5, 0.8, 0.1


def luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int"))))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def seeds(text: Column) -> Column:
    """array<struct<kind, start, end, match, before, after>> of the data of fixed form in `text`.

    kind is the place in KINDS. Matches that fail their check are dropped; nothing inside them is
    tried again.
    """
    digits = lambda m: F.regexp_replace(m, "[^0-9]", "")
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)"
    checks = {
        "email": (EMAIL, F.contains(text, F.lit("@")), lambda m: F.lit(True)),
        "ip": (IP, text.rlike(r"[0-9]\.[0-9]"), lambda m: m.rlike(rf"^{part}(?:\.{part}){{3}}$")),
        "card": (CARD, text.rlike(r"[0-9][\x20-]?[0-9]"), lambda m: F.length(digits(m)).between(12, 19) & luhn(digits(m))),
        "phone": (PHONE, F.contains(text, F.lit("+")), lambda m: F.length(digits(m)).between(9, 15)),
    }

    def of(kind: int) -> Column:
        pattern, may, check = checks[KINDS[kind]]
        good = F.filter(matches(text, F.lit(pattern)), lambda s: check(s["match"]))
        return F.when(may, _of_kind(F.lit(kind), good))

    return _with_context(text, F.flatten(F.array_compact(F.array(*map(of, range(len(KINDS)))))))


def _of_kind(kind: Column, found: Column) -> Column:
    return F.transform(found, lambda s: F.struct(kind.alias("kind"), *(s[k].alias(k) for k in ("start", "end", "match"))))


def _with_context(text: Column, found: Column) -> Column:
    """`found` (kind, start, end, match) plus the one or two words `before` and the word `after` in `text`.

    Identifiers among these words count as the word #, whatever they are. The text is cut into
    pieces first, so that a place far into it costs no more than one at its start.
    """
    def sides(s: Column, pieces: Column) -> Column:
        piece = lambda i: F.coalesce(F.get(pieces, i), F.lit(""))
        first, last = (F.floor(s[k] / SIDE).cast("int") for k in ("start", "end"))
        before = F.right(F.concat(piece(first - 1), F.left(piece(first), s["start"] % SIDE)), F.lit(SIDE))
        after = F.left(F.concat(F.substring(piece(last), s["end"] % SIDE + 1, F.lit(SIDE)), piece(last + 1)), F.lit(SIDE))
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"),
                        F.lower(F.regexp_extract(_masked(before), r"((?:\S+\s+)?\S+)\s*$", 1)).alias("before"),
                        F.lower(F.regexp_extract(_masked(after), r"^\s*(\S+)", 1)).alias("after"))

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{SIDE}}}"), F.lit(0))
    return bind(found, lambda all_: F.when(F.size(all_) > 0, bind(pieces, lambda p: F.transform(all_, lambda s: sides(s, p)))))


def _masked(text: Column) -> Column:
    """`text` with # for each identifier, number or row of them."""
    one = rf"(?:{SPELLED}|[(\[+]*+[\p{{L}}._%/-]*+[0-9][\p{{L}}\p{{N}}._%@/-]*+[)\]]*+)"
    return F.regexp_replace(F.regexp_replace(text, rf"{one}(?:\s*+{one})*+", "#"), r"\s+", " ")


def candidates(text: Column) -> Column:
    """The identifier-like strings of `text`, in the form of `seeds` with a null kind."""
    def of(pattern: str) -> Column:
        found = F.filter(matches(text, F.lit(pattern)), lambda s: F.length(s["match"]) >= 4)
        return _with_context(text, _of_kind(F.lit(None).cast("int"), found))

    return F.when(text.rlike(MAY_SPELL), of(f"{SPELLED}|{NUMBERS}")).when(text.rlike("[0-9]"), of(NUMBERS))


def veiled(found: Column, secret: str) -> Column:
    """`found` with hashes, which `secret` goes into, for what the texts say: the `instance` and its `patterns`.

    A pattern is the two words before (one at a text's start) or the words on either side, of which
    one may be missing. What is written to shared folders holds no personal data in this form.
    """
    veil = lambda said: F.sha2(F.concat(F.lit(secret), said), 256)

    def patterns(s: Column) -> Column:
        return F.transform(F.array_compact(F.array(
            F.when(s["before"] != "", F.concat(F.lit("<"), s["before"])),
            F.when(F.concat(s["before"], s["after"]) != "", F.concat_ws(" _ ", F.regexp_extract(s["before"], r"(\S+)$", 1), s["after"])))), veil)

    return F.transform(found, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                 veil(s["match"]).alias("instance"), patterns(s).alias("patterns")))


def apart(found: Column, others: Column) -> Column:
    """Those of `found` that overlap none of `others`."""
    def free(order: Column) -> Column:
        parts = F.struct(F.transform(order, lambda s: s["start"]).alias("starts"), running(F.transform(order, lambda s: s["end"]), F.greatest).alias("reach"))
        return bind(parts, lambda p: F.filter(found, lambda c: ~F.coalesce(
            F.get(p["reach"], below(p["starts"], c["end"]) - 1) > c["start"], F.lit(False))))

    order = F.array_sort(F.transform(others, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    return F.when(F.size(others) > 0, bind(order, free)).otherwise(found)


def discover(found: DataFrame, support: int = SUPPORT, confidence: float = CONFIDENCE, doubt: float = DOUBT) -> DataFrame:
    """(row, kind, start, end) of the candidates in `found` that their surroundings give away.

    `found` has a row for each seed and candidate: row, kind (null: candidate), start, end, instance
    and patterns, as `veiled` gives them. A pattern's score for a kind is the trusted share of its distinct
    instances, where those not trusted yet, and one more, count as `doubt` each; it counts from
    `support` trusted instances on. An instance's score is the chance that one of its patterns is
    right. From `confidence` on it is trusted like a seed, and may make further patterns count.
    """
    edges = settle(found.select("kind", "instance", F.explode("patterns").alias("pattern")).distinct(), "patterns")
    trusted = settle(edges.where("kind is not null").select("instance", "kind").distinct(), "trusted")
    # A pattern with fewer instances than `support` can never count.
    total = edges.groupBy("pattern").agg(F.countDistinct("instance").alias("all")).where(F.col("all") >= support)
    edges = settle(edges.select("instance", "pattern").distinct().join(total, "pattern"), "patterns")
    best = None
    while True:
        held = edges.join(trusted, "instance").groupBy("pattern", "all", "kind").agg(F.count("*").alias("n"))
        known = F.sum("n").over(Window.partitionBy("pattern"))
        unknown = F.greatest(F.col("all") - known, F.lit(0)) + 1
        worth = (held.withColumn("worth", F.col("n") / (known + doubt * unknown)).where(F.col("n") >= support)
                 .select("pattern", "kind", "worth"))
        new = settle(edges.join(trusted, "instance", "left_anti").join(worth, "pattern").groupBy("instance", "kind")
                     .agg((1 - F.exp(F.sum(F.log1p(-F.col("worth"))))).alias("score")).where(F.col("score") >= confidence)
                     .groupBy("instance").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind")), "trusted")
        best = new if best is None else best.union(new)
        if new.isEmpty():
            break
        trusted = trusted.union(new)
    places = found.where("kind is null").drop("kind")
    return places.join(best, "instance").select("row", "kind", "start", "end")


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) of `docs` (doc_id, text): arrays of (start, kind, end) in code points.

    `base` has the data of fixed form and `spans` also what was discovered; both are ordered by
    start, then kind. A null text counts as empty, and repeated rows each keep their own result.
    """
    text = text_or_empty(F.col("text"))
    secret = uuid4().hex
    rows = settle(docs.select("doc_id", "text").where("text is not null").select(
        "doc_id", veiled(seeds(text), secret).alias("seeds"), veiled(candidates(text), secret).alias("candidates"))
        .union(docs.where("text is null").select("doc_id", F.lit(None), F.lit(None)))
        .withColumn("row", F.monotonically_increasing_id()), "personal-data")
    order = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    other = F.when(F.size("candidates") > 0, apart(F.col("candidates"), F.col("seeds")))
    found = rows.select("row", F.inline(F.concat(F.coalesce("seeds", F.array()), F.coalesce(other, F.array()))))
    more = discover(found).groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    base = order(F.coalesce("seeds", F.array().cast(rows.schema["seeds"].dataType)))
    return (rows.join(more, "row", "left").select("doc_id", base.alias("base"), "more")
            .select("doc_id", "base", F.array_sort(F.concat("base", F.coalesce("more", F.array().cast("array<struct<start:int,kind:int,end:int>>")))).alias("spans")))


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """doc_id, the number of finds of each fixed form, a hash of their places, and all places."""
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long").alias(f"n_{KINDS[i]}")
    return personal_data(docs).select("doc_id", *map(count, range(len(KINDS))),
                                      F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
