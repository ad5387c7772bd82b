"""Secrets in texts: known patterns, and strings that a battery of randomness tests finds too random for writing.

Everything is a DataFrame expression. The tests look at words of twenty or more characters of common encodings:
chi-squared distance from a uniform use of the encoding's alphabet, the number of runs of lower-case letters,
upper-case letters, digits and marks, and the correlation of neighbouring characters. Each test has two uses: strings
that differ clearly from random ones in any of them are dismissed, and the first two are joined into the probability
that ordinary writing looks as random. Which probabilities count as a discovery depends on those of all candidates of
the corpus, so that about FALSE_SHARE of the discoveries are wrong; long strings, which the tests judge better, get a
larger part of that allowance (weighted Benjamini-Hochberg).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.sources.tables import read_table

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A run too short for the rule has no other start that would fit, so the least length can be part of the pattern.
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
RANDOM = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
KINDS = ["assign", "access", "hex", "random"]

FALSE_SHARE = 0.01
#: Bounds of the length classes, and the steps in which minus log10 of a probability is counted.
LENGTHS = [20, 28, 40, 64, 128]
STEPS, MOST = 10, 300
#: Alphabet size of each inferred encoding, and how far ordinary writing exceeds a uniform use of it, per character.
ENCODINGS = {"[0-9a-fA-F]+": (16, 0.8), "[A-Z2-7]+=*": (32, 1.1), "[a-z]+": (26, 0.7), ".*": (64, 3.0)}
#: How often ordinary writing changes between kinds of characters.
CHANGES = 0.12
#: Standard deviations from which a test alone dismisses a string as not random.
DISMISSED = 3.3


def _spans(text: Column, pattern: str, kind: int, least: int = 0) -> Column:
    """Places of all matches, as structs (start, kind, end, value); with `least`, group 1 needs so many characters."""
    whole, group = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.lit(1 if least else 0)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), F.regexp_extract_all(text, F.lit(pattern), group).alias("value"))
    begun = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>").alias("found"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        fits = part["match"].isNotNull() & (F.length(part["value"]) >= least)
        return F.struct(end.alias("at"), F.when(fits, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    found = F.aggregate(parts, begun, add, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(begun["found"])


def _encoding(value: Column, place: int) -> Column:
    chosen = F.lit(None)
    for pattern, figures in reversed(ENCODINGS.items()):
        chosen = F.when(value.rlike(f"^{pattern}$"), F.lit(float(figures[place]))).otherwise(chosen)
    return chosen


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _given(values: dict[str, Column], result: Callable[[Column], Column]) -> Column:
    """`result` of named values, each of which is worked out once."""
    return F.transform(F.array(F.struct(*[value.alias(name) for name, value in values.items()])), result)[0]


def _judged(value: Column) -> Column:
    """Length class of a string and its `rarity`, minus log10 of the chance that ordinary writing looks as random."""
    n, letters = F.length(value).cast("double"), F.split(value, "")
    shares = [F.length(F.regexp_replace(value, f"[^{x}]", "")) / n for x in ("a-z", "A-Z", "0-9")]
    codes = F.transform(letters, lambda x: F.ascii(x).cast("double"))
    measured = {
        "n": n,
        "k": _encoding(value, 0),
        "excess": _encoding(value, 1),
        "squares": _sum(F.transform(F.array_distinct(letters), lambda x: F.pow(n - F.length(F.replace(value, x, F.lit(""))), F.lit(2)))),
        "changes": F.size(F.regexp_extract_all(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"), F.lit(0))) - 1,
        "mixing": 1 - sum(x * x for x in shares),
        "apart": _given({"codes": codes, "mean": _sum(codes) / n}, lambda x: F.transform(x["codes"], lambda y: y - x["mean"])),
    }

    def rarity(x: Column) -> Column:
        chi = x["k"] * x["squares"] / x["n"] - x["n"]
        pairs = F.zip_with(x["apart"], F.slice(x["apart"], 2, 2_000_000_000), lambda a, b: a * F.coalesce(b, F.lit(0.0)))
        serial = _sum(pairs) / F.greatest(_sum(F.transform(x["apart"], lambda a: a * a)), F.lit(1e-9))
        expected = (x["n"] - 1) * x["mixing"]
        off = [
            (chi - x["k"] + 1) / F.sqrt(2 * (x["k"] - 1)),
            F.abs(x["changes"] - expected) / F.sqrt(F.greatest(F.lit(1.0), expected * (1 - x["mixing"]))),
            F.abs(serial) * F.sqrt(x["n"]),
        ]
        surplus = x["n"] * x["excess"]
        flat = (x["k"] - 1 + surplus - chi) / F.sqrt(2 * (x["k"] - 1) + 4 * surplus)
        lively = (x["changes"] - (x["n"] - 1) * CHANGES) / F.sqrt((x["n"] - 1) * CHANGES * (1 - CHANGES))
        z = (flat + lively) / math.sqrt(2)
        random = F.greatest(*off) < DISMISSED
        # The tail of the normal distribution, to within a few hundredths of its logarithm.
        tail = (0.717 * z + 0.416 * z * z) / math.log(10)
        kind = sum(F.when(x["n"] >= size, 1).otherwise(0) for size in LENGTHS)
        return F.struct(kind.alias("class"), F.when(random & (z > 0), tail).otherwise(0.0).alias("rarity"))

    return _given(measured, rarity)


def _thresholds(tested: DataFrame) -> dict[int, float]:
    """The least rarity that is a discovery, by length class, from counts over all candidates."""
    step = F.least(F.floor(F.col("rarity") * STEPS), F.lit(MOST)).alias("step")
    counts = {(x["class"], x["step"]): x["count"] for x in tested.groupBy("class", step).count().collect()}
    total = sum(counts.values())
    mean = sum(LENGTHS[k - 1] * count for (k, _), count in counts.items()) / max(1, total)
    gains = {k + 1: math.log10(size / mean) for k, size in enumerate(LENGTHS)} if total else {}
    for least in range(1, MOST + 1):
        found = sum(count for (k, step), count in counts.items() if step > 0 and step / STEPS + gains[k] >= least / STEPS)
        if found and 10 ** (-least / STEPS) * total <= FALSE_SHARE * found:
            return {k: max(least / STEPS - gain, 1 / STEPS) for k, gain in gains.items()}
    return {}


def with_secrets(docs: DataFrame) -> DataFrame:
    """All rows and columns of docs with `secrets`, an array of (start, kind, end) in order of start and kind.

    Places count characters (code points) and `end` is exclusive; `kind` is an index of KINDS. Strings found by
    their randomness alone are only added where no known pattern matches. A null or empty text has no secrets.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    candidates = docs.select(F.explode(_spans(text, RANDOM, 3)).alias("span")).select(_judged(F.col("span.value")).alias("judged"))
    limits = _thresholds(candidates.select("judged.*"))
    found = docs.withColumn("secrets", F.concat(_spans(text, ASSIGN, 0, 6), _spans(text, ACCESS, 1), _spans(text, HEX, 2)))
    if limits:
        limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])

        def discovered(span: Column) -> Column:
            apart = ~F.exists("secrets", lambda x: (x["start"] < span["end"]) & (span["start"] < x["end"]))
            return apart & _given({"judged": _judged(span["value"])}, lambda x: x["judged"]["rarity"] >= limit[x["judged"]["class"]])

        found = found.withColumn("secrets", F.concat("secrets", F.filter(_spans(text, RANDOM, 3), discovered)))
    return found.withColumn("secrets", F.array_sort(F.transform("secrets", lambda x: F.struct(x["start"], x["kind"], x["end"]))))


def without_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """All rows and columns of docs, each secret in the text replaced by a mask; spans that overlap share one."""
    begun = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        text = F.when(span["start"] >= state["at"], F.concat(state["text"], before, F.lit(mask))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), text.alias("text"))

    rest = F.aggregate("secrets", begun, cut, lambda x: F.concat(x["text"], F.substring(F.col("text"), x["at"] + 1, F.length("text"))))
    return with_secrets(docs).withColumn("text", F.when(F.size("secrets") > 0, rest).otherwise(F.col("text"))).drop("secrets")


def listed_secrets(docs: DataFrame) -> DataFrame:
    """Each row of (doc_id, text) with its secrets by kind, a checksum of the known ones and the list of all."""
    names = F.array(*[F.lit(x) for x in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")

    def counted(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    known = F.sha2(listed(F.filter("secrets", lambda x: x["kind"] < 3)), 256)
    return with_secrets(docs.select("doc_id", "text")).select("doc_id", *map(counted, range(3)), known.alias("base_sha256"), listed(F.col("secrets")).alias("spans"), counted(3))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the documents table."""
    return listed_secrets(read_table(spark, folder, "documents"))
