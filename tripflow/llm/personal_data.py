"""Personal data and secrets in texts: strict patterns, and boosted trees over looser candidates.

Patterns with checks (number ranges, check digits, lengths) find what is certain.  Looser
generators propose overlapping spans besides, and gradient-boosted trees judge them by format
and context; a threshold calibrated for precision selects the ones to redact.  Everything is
DataFrame operations and Spark ML, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import checkpoint_root

# Possessive quantifiers change no match here; they keep long runs from being tried again.
EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

#: Looser candidates: long runs of letters and digits, phone numbers without a country code,
#: and unbroken numbers of a card's length.  Card numbers in groups come from `_grouped_cards`.
LOOSE = {
    "secret": r"[A-Za-z0-9_/+]{16,}+",
    "phone": r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "card": r"[0-9]{13,19}+",
}
#: What stands before a span that is surely a secret; examples for the trees are labelled by it.
SECRET_BEFORE = r"(?i)(password|passwd|secret|token|api.?key)\s*[=:]\s*\x22?$"
BEFORE_CHARS = 16

TREES, DEPTH = 10, 3
#: Share of selected spans that must be right among labelled examples.
LEAST_PRECISION = 0.95


def _spans(text: Column, pattern: str, needs: str) -> Column:
    """Leftmost non-overlapping matches: `start`, `end` (exclusive) and `value`, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    empty = F.array().cast("array<struct<start: int, end: int, value: string>>")
    placed = F.aggregate(
        F.zip_with(gaps, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda state, x: F.struct(
            (state["at"] + x["gap"] + F.coalesce(F.length(x["value"]), F.lit(0))).alias("at"),
            F.when(x["value"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(F.struct(
                (state["at"] + x["gap"]).alias("start"),
                (state["at"] + x["gap"] + F.length(x["value"])).alias("end"),
                x["value"].alias("value"))))).alias("spans")),
        lambda state: state["spans"])
    return F.when(text.rlike(needs), placed).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check that payment card numbers are made to pass."""
    doubled = lambda digit, i: F.when(i % 2 == 0, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda c: F.coalesce(F.expr("0") + c.try_cast("int"), F.lit(0)))
    return F.aggregate(F.transform(digits, doubled), F.lit(0), lambda s, x: s + x) % 10 == 0


def _certain(kind: str, value: Column) -> Column:
    """The checks of each strict kind."""
    n = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255),
        "card": n.between(13, 19) & _luhn(value),
        "phone": n.between(9, 15),
    }[kind]


FEATURES = ("length", "digits", "capitals", "small", "separators", "luhn", "opened", "named", "in_word")


def _features(value: Column, before: Column) -> Column:
    """Format and context of a candidate, in the order of FEATURES.

    Lengths (on a logarithmic scale) and shares are rounded, so that many candidates are equal.
    """
    length = F.length(value).cast("double")
    share = lambda chars: F.round(20 * F.length(F.regexp_replace(value, f"[^{chars}]", "")) / length) / 20
    flag = lambda condition: condition.cast("double")
    return F.array(
        F.round(4 * F.log2(length)), share("0-9"), share("A-Z"), share("a-z"), share(r"\x20().-"), flag(_luhn(value)),
        flag(before.rlike(r"[=:\x22(]\s*$")), flag(before.rlike(r"(?i)(tel|phone|fax|call|card|visa|key|pass|secret|token)")),
        flag(before.rlike(r"[A-Za-z0-9]$")))


def _grouped_cards(text: Column) -> Column:
    """Card numbers in groups of digits, as in `_spans`, wherever they start in a longer run of groups.

    They may overlap: every group is tried as the first one, with every length a card may have.
    """
    def of_length(run: Column, n: int) -> Column:
        # Matches are empty, so the next one may start inside the number that follows.
        pattern = rf"(?<![0-9])(?![0-9]{{{n}}})(?=([0-9](?:[\x20-]?[0-9]){{{n - 1}}})(?![0-9]))"
        found = F.regexp_extract_all(run["value"], F.lit(pattern), F.lit(1))
        gaps = F.transform(F.split(run["value"], pattern, -1), F.length)
        # An empty match at the very start splits nothing off.
        gaps = F.when(F.size(gaps) == F.size(found), F.concat(F.array(F.lit(0)), gaps)).otherwise(gaps)
        return F.aggregate(
            F.zip_with(gaps, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))),
            F.struct(run["start"].alias("at"), F.array().cast("array<struct<start: int, end: int, value: string>>").alias("spans")),
            lambda state, x: F.struct(
                (state["at"] + x["gap"]).alias("at"),
                F.when(x["value"].isNotNull() & _luhn(x["value"]), F.concat(state["spans"], F.array(F.struct(
                    (state["at"] + x["gap"]).alias("start"),
                    (state["at"] + x["gap"] + F.length(x["value"])).alias("end"),
                    x["value"].alias("value"))))).otherwise(state["spans"]).alias("spans")),
            lambda state: state["spans"])

    runs = F.filter(_spans(text, CARD, r"[0-9](?:[\x20-]?[0-9]){12}"), lambda run: F.length(run["value"]) > 13)
    return F.flatten(F.transform(runs, lambda run: F.concat(*[of_length(run, n) for n in range(13, 20)])))


def _candidates(text: Column, kind: str) -> Column:
    """Loose spans with features and a label: 1 sure, 0 surely not, null unknown."""
    def described(span: Column) -> Column:
        value = span["value"]
        first = F.greatest(span["start"] - BEFORE_CHARS, F.lit(0))
        before = F.substring(text, first + 1, span["start"] - first)
        in_run = before.rlike(r"[0-9][\x20-]$") | F.substring(text, span["end"] + 1, F.lit(2)).rlike(r"^[\x20-][0-9]")
        mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
        label = {
            "secret": F.when(before.rlike(SECRET_BEFORE), 1).when(~mixed, 0),
            "phone": F.when(before.rlike(r"\+[0-9]{1,3}\x20?$"), 1).when(before.rlike("[0-9.]$"), 0),
            # In a longer run, some numbers pass the check by chance.
            "card": F.when(~_luhn(value), 0).when(~in_run, 1),
        }[kind]
        return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        _features(value, before).alias("features"), label.cast("double").alias("label"))

    spans = _spans(text, LOOSE[kind], "[0-9]")
    return F.transform(F.concat(spans, _grouped_cards(text)) if kind == "card" else spans, described)


def _judged(candidates: DataFrame) -> DataFrame:
    """Candidates (`row`, `kind`, `start`, `end`, `features`, `label`) that the trees select."""
    kinds = list(LOOSE)
    inputs = F.concat(F.array(*[(F.col("kind") == k).cast("double") for k in kinds]), F.col("features"))
    rows = candidates.withColumn("inputs", inputs)
    # Every labelled candidate counts; equal ones are one example with their number as its weight.
    held = F.pmod(F.xxhash64("row", F.lit(1)), F.lit(4)) == 0
    examples = rows.filter("label is not null").groupBy(held.alias("held"), "kind", "inputs", "label").agg(
        F.count("*").cast("double").alias("n")).withColumn("inputs", array_to_vector("inputs")).checkpoint()
    fitting, calibrating = examples.filter("not held"), examples.filter("held")
    if fitting.select("label").distinct().count() < 2:
        return candidates.filter("false")
    model = GBTClassifier(featuresCol="inputs", labelCol="label", weightCol="n", maxIter=TREES, maxDepth=DEPTH, seed=7).fit(fitting)
    score = F.round(vector_to_array("probability")[1], 2).alias("score")
    # Per kind, the lowest score from which on enough of the labelled examples are right.
    levels = model.transform(calibrating).select("kind", "label", "n", score).groupBy("kind", "score").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right")).collect()
    thresholds = {}
    for kind in kinds:
        n = right = 0
        for level in sorted((x for x in levels if x["kind"] == kind), key=lambda x: -x["score"]):
            n, right = n + level["n"], right + level["right"]
            if right >= LEAST_PRECISION * n:
                thresholds[kind] = level["score"]
    least = F.coalesce(*[F.when(F.col("kind") == k, F.lit(thresholds.get(k, 2.0))) for k in kinds])
    judged = model.transform(rows.withColumn("inputs", array_to_vector("inputs")))
    return judged.select("row", "kind", "start", "end", score).filter(F.col("score") >= least)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans to redact in every text, one row per input row.

    Returns `id_column`, `certain` and `added`, arrays of (kind, start, end) in code points, end
    exclusive.  `certain` holds what passes the strict patterns and checks, by kind as in KINDS,
    then start; `added` holds selected candidates that overlap none of those.  Null texts count
    as empty and have no spans.  Without labelled examples of both sorts nothing is added.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    strict = {"email": (EMAIL, "@"), "ip": (IP, r"[0-9]\.[0-9]"), "card": (CARD, "[0-9]"), "phone": (PHONE, r"\+[0-9]")}
    kept = lambda kind: F.transform(
        F.filter(_spans(F.col("text"), *strict[kind]), lambda x: _certain(kind, x["value"])),
        lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    found = docs.select(F.col(id_column).alias("id"), text.alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "id",
        F.concat(*[kept(kind) for kind in KINDS]).alias("certain"),
        F.concat(*[_candidates(F.col("text"), kind) for kind in LOOSE]).alias("loose"),
    ).checkpoint()
    apart = F.filter("loose", lambda x: ~F.exists("certain", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    candidates = found.select("row", F.explode("loose").alias("c")).select("row", "c.*")
    open_ones = found.select("row", F.explode(apart).alias("c")).select("row", "c.kind", "c.start", "c.end")
    added = _judged(candidates).join(open_ones, ["row", "kind", "start", "end"]).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("added"))
    nothing = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    return found.join(added, "row", "left").select(
        F.col("id").alias(id_column), "certain", F.coalesce("added", nothing).alias("added"))
