"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score.

All work happens inside a row, so no text is moved between tasks.  The patterns
never try a run of characters again from its middle, which keeps very long texts
linear: quantifiers are possessive where giving back characters cannot help.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,score:double>"
#: So many characters before a match are searched for context words.
CONTEXT_CHARS = 40


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(match: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of 10."""
    padded = F.lpad(digits(match), 20, "0")
    # Every second digit from the right counts double, less 9 above 9.
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = sum((F.substring(padded if i % 2 == 0 else doubled, i, 1).cast("int") for i in range(1, 21)), F.lit(0))
    return F.length(digits(match)).between(13, 19) & (total % 10 == 0)


def mod97_valid(match: Column) -> Column:
    """15 to 34 characters that leave 1 modulo 97 once the first four stand last and letters count from 10."""
    account = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(account, 5, 34), F.substring(account, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.length(account).between(15, 34) & (F.aggregate(F.split(moved, "(?<=.)(?=.)"), F.lit(0), step) == 1)


@dataclass(frozen=True)
class Kind:
    """``pattern`` proposes, ``valid`` confirms; the score is ``prior``, plus 0.4 after a context word."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    prior: float = 0.6
    context: str = ""


OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Kinds whose every confirmed match counts.
BASE = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        context="mail|contact|write",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"), context="ip|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", luhn_valid, context="card|visa|master|credit|tarjeta|carte|karte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(9, 15), context="phone|tel|call|mobile|fax|whatsapp"),
)
#: Kinds that count where their score reaches the threshold.
FURTHER = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        mod97_valid,
        context="iban|account|bank|konto|cuenta|compte",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
        lambda m: F.lit(True),
        prior=0.3,
        context="phone|tel|call|mobile|fax|whatsapp",
    ),
    Kind(
        "social_security",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda m: ~m.rlike("^(000|666|9)|-00-|0000$"),
        prior=0.3,
        context="ssn|social security",
    ),
)


def found(kind: Kind, matches: Column, gaps: Column, threshold: float) -> Column:
    """Spans of the confirmed matches, from the matches and the texts between them."""

    def step(seen: Column, pair: Column) -> Column:
        gap, match = pair["gaps"], pair["matches"]
        start = seen["at"] + F.length(gap)
        end = start + F.length(match)
        near = F.lower(F.right(gap, F.lit(CONTEXT_CHARS))).rlike(rf"\b({kind.context})")
        score = F.when(near, kind.prior + 0.4).otherwise(kind.prior)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        spans = F.when(kind.valid(match) & (score >= threshold), F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    pairs = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(matches)).alias("gaps"), matches.alias("matches"))
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(matches) > 0, F.aggregate(pairs, start, step, lambda seen: seen["spans"])).otherwise(none)


def with_personal_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Adds ``base_spans`` and ``further_spans``: kind, start, end and score, offsets in characters, end exclusive.

    Kinds come in the order of ``BASE`` and ``FURTHER``, spans of a kind by their
    start.  A further span that overlaps a base span is left out.  Null and empty
    texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents
    for kind in (*BASE, *FURTHER):
        rows = rows.withColumn(f"_{kind.name}", F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)))
    spans = {}
    for kinds, least in ((BASE, 0.0), (FURTHER, threshold)):
        for kind in kinds:
            matches = F.col(f"_{kind.name}")
            # Texts without a match are not searched again.
            gaps = F.when(F.size(matches) > 0, F.split(text, kind.pattern, -1))
            spans[kind.name] = found(kind, matches, gaps, least)
    rows = rows.withColumn("base_spans", F.concat(*(spans[k.name] for k in BASE)))
    rows = rows.withColumn("further_spans", F.concat(*(spans[k.name] for k in FURTHER)))
    apart = F.filter(
        "further_spans", lambda s: ~F.exists("base_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    )
    return rows.withColumn("further_spans", apart).drop(*(f"_{k.name}" for k in (*BASE, *FURTHER)))


def masked_text(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(done: Column, span: Column) -> Column:
        mark = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        kept = F.substring(text, done["at"] + 1, F.greatest(F.lit(0), span["start"] - done["at"]))
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], kept, mark)).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(by_start, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with all personal data in ``text`` masked.

    Every row stays, repeated ones and those with null or empty texts included, and every
    other column, whatever its name, is returned as it is.
    """
    # The row travels as one column, so that no name of its columns meets one of the search.
    rows = with_personal_data(documents.select(F.struct("*").alias("document"), "text"))
    text = masked_text(F.col("text"), F.concat("base_spans", "further_spans"))
    return rows.select(*((text if c == "text" else F.col("document").getField(c)).alias(c) for c in documents.columns))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: Kind) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind.name)).cast("long").alias(f"n_{kind.name}")

    return with_personal_data(documents).select(
        "doc_id",
        *map(count, BASE),
        F.sha2(places(F.col("base_spans")), 256).alias("base_sha256"),
        places(F.concat("base_spans", "further_spans")).alias("spans"),
    )
