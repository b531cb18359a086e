"""Personal data in texts, found by patterns and by weakly supervised span classification.

E-mail addresses, IP addresses, card numbers and phone numbers have forms that
a pattern and a checksum settle.  Secrets, social security numbers and names
do not.  For these, every candidate span gets votes from three labelers: its
form, a gazetteer, and the words before it.  Expectation-maximisation
estimates from all candidates how far each labeler can be trusted, and its
verdicts train a naive Bayes classifier over the features of a span, which
makes the final decision.

All work on texts is done by Spark's own functions.  Only tables of vote and
feature counts, which have a fixed greatest size, reach the calling process.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm.tables import corpus_table, packed, stored, unpacked

# Patterns are written so that a long run of fitting characters is read once: a
# match cannot begin inside a run unless an earlier match ended there, and
# possessive repetitions never step back.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = ("email", "ip", "card", "phone", "secret", "ssn", "name")

# Common first names.
FIRST_NAMES = (
    "Alice Andrea Andrew Anna Anthony Barbara Carlos Carmen Charles Christine Claire Daniel David Elizabeth Emily Emma Francisco George "
    "Hans Helen Isabel Jacques James Jean Jennifer Jessica John Jose Joseph Juan Julia Karen Karl Klaus Laura Linda Lisa Louis Luis Manuel "
    "Margaret Maria Marie Mark Martin Mary Matthew Michael Michelle Monika Nancy Nicole Olivia Patricia Paul Pedro Peter Philippe Pierre "
    "Richard Robert Sandra Sarah Sophie Stefan Steven Susan Thomas Ursula William Wolfgang"
).split()
# Common family names.
LAST_NAMES = (
    "Adams Allen Anderson Baker Becker Bernard Brown Campbell Carter Clark Collins Davis Diaz Dubois Durand Edwards Evans Fernandez Fischer "
    "Garcia Gomez Gonzalez Green Hall Harris Hernandez Hoffmann Jackson Johnson Jones Klein Lee Lewis Lopez Martin Martinez Meyer Miller "
    "Mitchell Moore Moreau Morgan Morris Müller Nelson Nguyen Parker Perez Petit Phillips Roberts Robinson Rodriguez Sanchez Schmidt Schneider "
    "Schulz Scott Simon Smith Taylor Thomas Thompson Torres Turner Wagner Walker Weber White Williams Wilson Wright Young"
).split()
# Words that follow a first name in the names of places, bodies and things.
PLACE_WORDS = (
    "Airport Avenue Award Bay Beach Boulevard Bridge Castle Cathedral Chapel Church City College County Court Creek Day Drive Fort Foundation "
    "Gardens Hill Hospital Hotel House Institute Island Islands Lake Lane Library Memorial Mountain Museum Palace Park Plaza Point Prize River "
    "Road School Sound Square Stadium State Station Street Tower University Valley"
).split()
# Beginnings of well-known access keys.
KEY_PREFIXES = ("AIza", "AKIA", "ASIA", "eyJ", "gh[opsu]_", "glpat-", "hf_", "sk-", "sk_live_", "xox[abp]-")
# Words before a span that speak for or against it, by kind.
CUES = {
    "secret": (r"token|secret|passw|pwd|api.?key|access.?key|private.?key|bearer|credential|auth", r"commit|sha-?\d|md5|checksum|digest|hash|uuid|revision|etag"),
    "ssn": (r"ssn|social.security|tax.?id|taxpayer", r"part|order|invoice|model|serial|isbn|item"),
    "name": (r"\b(?:mr|mrs|ms|dr|prof|name|dear|contact|herr|frau|monsieur|madame|se(?:ñ|n)ora?)\b", r"\b(?:saint|street|avenue|hotel|university|school)\b"),
}
CANDIDATES = (
    r"(?<![A-Za-z0-9_+/=.@-])(?:"
    r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![A-Za-z0-9_-])"
    r"|(?=[A-Za-z_+/=-]*+[0-9])(?=[0-9_+/=-]*+[A-Za-z])[A-Za-z0-9_+/=-]{20,}+(?![.@][A-Za-z0-9])"
    r"|(?:" + "|".join(FIRST_NAMES) + r") \p{Lu}\p{Ll}+(?![\p{L}\p{N}]))"
)
LABELERS = ("form", "gazetteer", "context")


BLOCK = 200


def bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def fold_in_blocks(items: Column, element: str, step, rest=lambda at, block: F.lit(None).cast("string")) -> Column:
    """Fold over ``items`` with a state ``at, rest, out``, where ``step`` appends values of type ``element`` to ``out``.

    Appending copies what is there, so each block of items has an ``out`` and
    a ``rest(at, block)`` of its own.  Returns the state after each block;
    ``items`` must not be empty.
    """

    def blocks(whole: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / BLOCK).cast("int")), lambda b: F.slice(whole, b * BLOCK + 1, F.lit(BLOCK)))

    def fold(done: Column, block: Column) -> Column:
        at = F.coalesce(F.get(done, F.size(done) - 1)["at"], F.lit(0))
        start = F.struct(at.alias("at"), rest(at, block).alias("rest"), F.array().cast(f"array<{element}>").alias("out"))
        return F.concat(done, F.array(F.aggregate(block, start, step)))

    none = F.array().cast(f"array<struct<at:int,rest:string,out:array<{element}>>>")
    return bound(items, lambda whole: F.aggregate(blocks(whole), none, fold))


def located(text: Column, pattern: str) -> tuple[Column, Column]:
    """All leftmost, non-overlapping matches, and the texts before each match and after the last."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)


def _with_places(found: Column, between: Column) -> Column:
    """Matches as ``text, start, end, before``; offsets are code points, ``before`` the 40 characters before the match."""
    place = "struct<text:string,start:int,end:int,before:string>"
    steps = F.arrays_zip(found.alias("m"), F.slice(between, F.lit(1), F.size(found)).alias("b"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(x["b"])
        end = begin + F.length(x["m"])
        span = F.struct(x["m"].alias("text"), begin.alias("start"), end.alias("end"), F.right(x["b"], F.lit(40)).alias("before"))
        return F.struct(end.alias("at"), done["rest"].alias("rest"), F.concat(done["out"], F.array(span)).alias("out"))

    return F.when(F.size(found) > 0, F.flatten(fold_in_blocks(steps, place, step)["out"])).otherwise(F.array().cast(f"array<{place}>"))


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a right Luhn check digit."""
    digits = F.split(F.reverse(number), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*(F.lit(v) for v in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


BASE_CHECKS = {
    "email": lambda x: F.lit(True),
    "ip": lambda x: F.forall(F.split(x, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))),
    "card": lambda x: F.when(F.length(_digits(x)).between(14, 19), passes_luhn(_digits(x))).otherwise(False),
    "phone": lambda x: F.length(_digits(x)).between(10, 15),
}


def _checked(placed: Column, kind: str) -> Column:
    good = F.filter(placed, lambda s: BASE_CHECKS[kind](s["text"]))
    return F.transform(good, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))


def base_spans(docs: DataFrame, text: str) -> DataFrame:
    """Add ``base``: the checked spans of the four kinds with fixed forms, as ``kind, start, end``."""
    columns = docs.columns
    spans = []
    for kind, pattern in BASE_PATTERNS.items():
        found, between = located(F.col(text), pattern)
        docs = docs.withColumn(f"__{kind}_found", found)
        # Texts without a match, the most by far, are not searched a second time.
        docs = docs.withColumn(f"__{kind}_between", F.when(F.size(f"__{kind}_found") > 0, between))
        spans.append(_checked(_with_places(F.col(f"__{kind}_found"), F.col(f"__{kind}_between")), kind))
    return docs.select(*columns, F.array_sort(F.concat(*spans)).alias("base"))


def _votes(span: Column) -> Column:
    """A candidate with its kind, votes (1 for, -1 against, 0 none) and features."""
    text, before = span["text"], F.lower(span["before"])
    kind = F.when(text.rlike(r"^\d{3}-\d{2}-\d{4}$"), "ssn").when(text.rlike(r"^\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}+$"), "name").otherwise("secret")
    digits = F.length(_digits(text))
    form = (
        F.when(kind == "ssn", F.when(text.rlike(r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)"), 1).otherwise(-1))
        .when(kind == "name", F.when(F.substring_index(text, " ", -1).isin(PLACE_WORDS) | span["before"].rlike(r"\b(?:San|Santa|Saint|Sainte|St\.?|Sankt) $"), -1).otherwise(0))
        .otherwise(F.when(text.rlike(r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$") | ((digits >= 3) & text.rlike("[a-z]") & text.rlike("[A-Z]")), 1).when(text.rlike(r"[-_/+=].*[-_/+=].*[-_/+=]") | (digits < 3), -1).otherwise(0))
    )
    gazetteer = F.when(kind == "ssn", F.when(text.isin("078-05-1120", "219-09-9999", "123-45-6789"), -1).otherwise(0)).when(kind == "name", F.when(F.substring_index(text, " ", -1).isin(LAST_NAMES), 1).otherwise(0)).otherwise(F.when(text.rlike("^(?:" + "|".join(KEY_PREFIXES) + ")"), 1).otherwise(0))
    context = F.lit(0)
    for name, (good, bad) in CUES.items():
        context = F.when(kind == name, F.when(before.rlike(f"(?:{good})[^a-z]*$") | before.rlike(good), 1).when(before.rlike(bad), -1).otherwise(0)).otherwise(context)
    features = F.array(
        F.concat(F.lit("length "), F.least(F.floor(F.length(text) / 8), F.lit(12)).cast("string")),
        F.concat(F.lit("digits "), F.floor(digits * 4 / F.length(text)).cast("string")),
        F.concat(F.lit("letters "), F.when(text.rlike("[a-z]") & text.rlike("[A-Z]"), "mixed").when(text.rlike("[a-z]"), "lower").when(text.rlike("[A-Z]"), "upper").otherwise("none")),
        F.concat(F.lit("after "), F.when(before.rlike(r"[=:]\s*[\"']?$"), "sign").when(before.rlike(r"[\"'(\[<]$"), "quote").otherwise("other")),
        F.concat(F.lit("cue "), context.cast("string")),
        F.concat(F.lit("listed "), gazetteer.cast("string")),
    )
    return F.struct(kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"), F.array(form, gazetteer, context).alias("votes"), features.alias("features"))


def estimate_labelers(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Expectation-maximisation over counts of vote patterns.

    Returns the share of real spans, and for each labeler how likely each of
    its votes is on a (false, real) span.  Labelers start out as more often
    right than wrong, and keep that as a weak prior.
    """
    prior = {1: (0.15, 0.5), 0: (0.35, 0.35), -1: (0.5, 0.15)}
    width = len(patterns[0][0]) if patterns else 0
    share, chance = 0.5, [dict(prior) for _ in range(width)]
    for _ in range(rounds):
        weights = [(votes, n, posterior(votes, share, chance)) for votes, n in patterns]
        real, total = sum(n * p for _, n, p in weights), sum(n for _, n, _ in weights)
        share = (real + 5) / (total + 10)
        for j in range(width):
            for v in prior:
                own = [(n * (1 - p), n * p) for votes, n, p in weights if votes[j] == v]
                false, true = (sum(x[i] for x in own) for i in (0, 1))
                chance[j][v] = ((false + 10 * prior[v][0]) / (total - real + 10), (true + 10 * prior[v][1]) / (real + 10))
    return share, chance


def posterior(votes: tuple[int, ...], share: float, chance: list[dict[int, tuple[float, float]]]) -> float:
    """Probability that a span with these votes is real."""
    false, true = (math.prod([c[v][i] for c, v in zip(chance, votes, strict=True)]) for i in (0, 1))
    return share * true / (share * true + (1 - share) * false)


def fit_span_classifier(candidates: DataFrame) -> dict[str, dict[str, float]]:
    """For each kind, the weight of each feature; ``""`` holds the start value.

    ``candidates`` has one row ``kind, votes, features`` per candidate span.
    """
    counts = candidates.groupBy("kind", "votes", "features").count()
    # Votes take 27 forms; all their features together some thousands.
    rows = [(r.kind, tuple(r.votes), r.features, r["count"]) for r in counts.collect()]
    model = {}
    for kind in sorted({r[0] for r in rows}):
        own = [r[1:] for r in rows if r[0] == kind]
        patterns: dict[tuple[int, ...], int] = {}
        for votes, _, n in own:
            patterns[votes] = patterns.get(votes, 0) + n
        share, chance = estimate_labelers(sorted(patterns.items()))
        false, true, sums = 1.0, 1.0, {}
        for votes, features, n in own:
            p = posterior(votes, share, chance)
            false, true = false + n * (1 - p), true + n * p
            for f in features:
                a, b = sums.get(f, (0.0, 0.0))
                sums[f] = (a + n * (1 - p), b + n * p)
        model[kind] = {"": math.log(true / false)} | {f: math.log((b + 1) / (true + 2)) - math.log((a + 1) / (false + 2)) for f, (a, b) in sorted(sums.items())}
    return model


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base`` and ``spans``: arrays of ``start, kind, end`` in code points, sorted; ``kind`` is a place in ``KINDS``.

    ``base`` holds e-mail addresses, IP addresses, card and phone numbers;
    ``spans`` these and, beside them, what at least one labeler votes for and
    the classifier accepts.  A NULL or empty text has no spans.  Existing
    columns of the two names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("base", "spans")]
    rows = docs.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("__text"))
    rows = base_spans(rows, "__text")
    found, between = located(F.col("__text"), CANDIDATES)
    rows = rows.withColumn("__found", found).withColumn("__between", F.when(F.size("__found") > 0, between))
    rows = rows.withColumn("__placed", _with_places(F.col("__found"), F.col("__between")))
    rows = stored(rows.select(*kept, "base", F.transform("__placed", _votes).alias("__candidates")), "personal-data")
    model = fit_span_classifier(rows.select(F.explode("__candidates").alias("c")).select("c.kind", "c.votes", "c.features"))
    accepted = F.filter("__candidates", lambda c: _accepted(c, model))
    clear = F.filter(accepted, lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    places = F.array(*map(F.lit, KINDS))
    more = F.transform(clear, lambda c: F.struct(c["start"].alias("start"), (F.array_position(places, c["kind"]) - 1).cast("int").alias("kind"), c["end"].alias("end")))
    return rows.select(*kept, "base", F.array_sort(F.concat("base", more)).alias("spans"))


def _score(candidate: Column, weights: dict[str, float]) -> Column:
    table = F.create_map(*(F.lit(x) for item in weights.items() for x in item))
    return F.aggregate(candidate["features"], F.lit(weights[""]), lambda a, f: a + F.coalesce(F.element_at(table, f), F.lit(0.0)))


def _accepted(candidate: Column, model: dict[str, dict[str, float]]) -> Column:
    verdict = F.lit(False)
    for kind, weights in model.items():
        verdict = F.when(candidate["kind"] == kind, _score(candidate, weights) > 0).otherwise(verdict)
    return verdict & F.array_contains(candidate["votes"], 1)


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every span replaced by its kind in angle brackets, e.g. ``<email>``; overlapping spans become one.

    Returns the columns of ``docs``; texts without spans, and NULL, stay as
    they are.
    """
    names = F.array(*map(F.lit, KINDS))

    def step(done: Column, s: Column) -> Column:
        gap = F.substr(done["rest"], F.lit(1), s["start"] - done["at"])
        parts = F.array(gap, F.concat(F.lit("<"), F.element_at(names, s["kind"] + 1), F.lit(">")))
        apart, end = s["start"] >= done["at"], F.greatest(done["at"], s["end"])
        out = F.when(apart, F.concat(done["out"], parts)).otherwise(done["out"])
        return F.struct(end.alias("at"), F.substr(done["rest"], end - done["at"] + 1).alias("rest"), out.alias("out"))

    def rest(at: Column, block: Column) -> Column:
        """The text up to the last span of a block."""
        return F.substr(F.col("text"), at + 1, F.get(block, F.size(block) - 1)["start"] - at)

    clean = bound(fold_in_blocks(F.col("spans"), "string", step, rest), lambda f: F.concat(F.array_join(F.flatten(f["out"]), ""), F.substr(F.col("text"), F.element_at(f, -1)["at"] + 1)))
    found = find_personal_data(packed(docs, text))
    return unpacked(found.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))), docs.columns, text)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(corpus_table(spark, root, "documents").select("doc_id", "text"))
    counts = [count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in BASE_PATTERNS]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("base")).cast("binary"), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
