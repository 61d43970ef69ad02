r"""Find secrets in whole texts, natively: known formats by pattern, unknown ones by entropy.

Known formats are credentials assigned to a telling name, cloud access keys and
hexadecimal strings. Further candidates are long strings of key-like characters.
A window slides over each; per step one character's count rises and another's
falls, which is enough to keep the window's Shannon entropy current. A candidate whose
most varied window reaches the limit of its character class is reported, unless
an allow-list names it as harmless.

Positions count code points from 0; ends are exclusive. Defined results: a null or
empty text has no spans. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers added up, and characters of text cut out, at a time: very long texts with many secrets stay cheap.
BLOCK, CHUNK = 64, 1024


class Pattern(NamedTuple):
    kind: str
    regex: str
    group: int  # whose length counts
    least: int


PATTERNS = [
    Pattern("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Pattern("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Pattern("hex", r"[0-9a-f]{16,}", 0, 16),
]


class CharacterClass(NamedTuple):
    kind: str
    regex: str
    alphabet: str
    window: int
    least_bits: float


UPPER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
CLASSES = [
    CharacterClass("entropy_hex", r"(?<![A-Za-z0-9])(?=[A-F]*[0-9])(?=[0-9]*[A-F])[0-9A-F]{24,}(?![A-Za-z0-9])", DIGITS + "ABCDEF", 16, 3.0),
    CharacterClass("entropy_text", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}", UPPER + UPPER.lower() + DIGITS + "+/_-", 20, 3.7),
    # One case with digits, beyond hex. A digit stands before a letter, unlike in numbered words.
    CharacterClass("entropy_lower", r"(?<![A-Za-z0-9])(?=[a-z]*[0-9]+[a-z])(?=[0-9a-f]*[g-z])[a-z0-9]{20,}(?![A-Za-z0-9])", UPPER.lower() + DIGITS, 20, 3.4),
    CharacterClass("entropy_upper", r"(?<![A-Za-z0-9])(?=[A-Z]*[0-9]+[A-Z])(?=[0-9A-F]*[G-Z])[A-Z0-9]{20,}(?![A-Za-z0-9])", UPPER + DIGITS, 20, 3.4),
]
#: One or more words written together, such as `index`, `QuarterlyReport` or `README`; random letters rarely look so.
WORDS = r"(?=[A-Za-z])[a-z]*+(?:[A-Z]++[a-z]{2,}+)*+[A-Z]*+"
#: Harmless candidates: placeholders, alphabets, identifiers of records, bank accounts, and file paths, whose last part may be numbered or short.
ALLOWED = (
    r"(?i:example|placeholder|dummy|x{6}|abcdefgh|01234567)|^(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})$|^[A-Z]{2}[0-9]{2}[A-Z0-9]{4}[0-9]{10}"
    rf"|^/?(?:{WORDS}[/_-])++(?:{WORDS}[0-9]*|[A-Za-z0-9]{{0,8}})$"
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(numbers: Column, add: Callable[[Column, Column], Column]) -> Column:
    """What the numbers up to and with each element add up to (from 0), in blocks."""
    total = lambda xs: F.aggregate(xs, F.lit(0), add)
    cut = lambda xs: F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(F.size(xs) / BLOCK) - 1, F.lit(0)).cast("int")), lambda b: F.slice(xs, b * BLOCK + 1, BLOCK))
    within = lambda xs, base: F.transform(xs, lambda _, i: add(base, total(F.slice(xs, F.lit(1), i + 1))))
    return let(numbers, lambda all_: let(cut(all_), lambda blocks: let(F.transform(blocks, total), lambda totals:
        F.flatten(F.transform(blocks, lambda xs, b: let(total(F.slice(totals, F.lit(1), b)), lambda base: within(xs, base)))))))


def locate(texts: DataFrame, regex: str, group: int, name: str) -> DataFrame:
    """Add `name`: the leftmost non-overlapping matches with `start`, `end`, `match` and the text of `group`."""
    found = texts.withColumn(f"{name}_m", F.regexp_extract_all("text", F.lit(regex), F.lit(0)))
    hit = F.size(f"{name}_m") > 0
    parts = F.arrays_zip(
        F.col(f"{name}_m").alias("match"), F.regexp_extract_all("text", F.lit(regex), F.lit(group)).alias("part"),
        F.slice(F.split("text", regex, -1), F.lit(1), F.size(f"{name}_m")).alias("gap"),
    )
    found = found.withColumn(name, F.when(hit, parts)).drop(f"{name}_m")
    ends = F.when(F.col(name).isNotNull(), running(F.transform(name, lambda x: F.length(x["gap"]) + F.length(x["match"])), lambda a, b: a + b))
    found = found.withColumn(f"{name}_ends", ends)
    placed = F.zip_with(name, f"{name}_ends", lambda x, end: F.struct(x["match"].alias("match"), x["part"].alias("part"), (end - F.length(x["match"])).alias("start"), end.alias("end")))
    return found.withColumn(name, placed).drop(f"{name}_ends")


def most_varied_window(text: Column, kind: CharacterClass) -> Column:
    """The highest Shannon entropy in bits of any window of a text made of the class's characters."""
    size = kind.window
    weight = F.array(*(F.lit(c * log2(c) if c else 0.0) for c in range(size + 1)))  # the entropy is log2(size) - sum of weights / size
    codes = F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.instr(F.lit(kind.alphabet), c))
    steps = F.slice(F.arrays_zip(codes.alias("enter"), F.concat(F.array_repeat(F.lit(0), size), codes).alias("leave")), F.lit(1), F.length(text))
    start = F.struct(F.array_repeat(F.lit(0), len(kind.alphabet)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("n"), F.lit(float("inf")).alias("least"))

    def slide(state: Column, step: Column) -> Column:
        count = lambda code: F.coalesce(F.get(state["counts"], code - 1), F.lit(0))
        change = lambda code, by: F.get(weight, count(code) + by) - F.get(weight, count(code))
        leaves = F.when(step["leave"] > 0, change(step["leave"], -1)).otherwise(0.0)
        total = state["sum"] + F.when(step["enter"] == step["leave"], 0.0).otherwise(change(step["enter"], 1) + leaves)
        counts = F.transform(state["counts"], lambda c, i: c + (step["enter"] == i + 1).cast("int") - (step["leave"] == i + 1).cast("int"))
        full = state["n"] + 1 >= size
        return F.struct(counts.alias("counts"), total.alias("sum"), (state["n"] + 1).alias("n"), F.when(full, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    return log2(size) - F.aggregate(steps, start, slide, lambda state: state["least"]) / size


def find_secrets(documents: DataFrame, text: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """Add `known` and `suspected`, arrays of spans (kind, start, end), to `documents`, which become a struct `row`."""
    found = documents.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Spans are ordered by start, then by kind as listed.
    span = lambda kind: lambda x: F.struct(x["start"].alias("start"), F.lit(order.index(kind)).alias("place"), F.lit(kind).alias("kind"), x["end"].alias("end"))
    order = [*(p.kind for p in PATTERNS), *(c.kind for c in CLASSES)]
    for kind, regex, group, least in PATTERNS:
        found = locate(found, regex, group, kind)
        found = found.withColumn(kind, F.transform(F.filter(kind, lambda x: F.length(x["part"]) >= least), span(kind)))
    for klass in CLASSES:
        found = locate(found, klass.regex, 0, klass.kind)
        secret = lambda x: ~F.regexp_like(x["match"], F.lit(allowed)) & (most_varied_window(x["match"], klass) >= klass.least_bits)
        found = found.withColumn(klass.kind, F.transform(F.filter(klass.kind, secret), span(klass.kind)))
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    joined = lambda kinds: F.transform(F.array_sort(F.concat(*(F.coalesce(F.col(k), none) for k in kinds))), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return found.select("row", "text", joined(order[: len(PATTERNS)]).alias("known"), joined(order[len(PATTERNS) :]).alias("suspected"))


def merge_spans(known: Column, suspected: Column) -> Column:
    """All spans by start; those of one start with known kinds first."""
    placed = lambda spans, late: F.transform(spans, lambda x, i: F.struct(x["start"].alias("start"), F.lit(late).alias("late"), i.alias("i"), x.alias("span")))
    return F.transform(F.array_sort(F.concat(placed(known, 0), placed(suspected, 1))), lambda x: x["span"])


def _mask(text: Column, spans: Column, mask: str) -> Column:
    """The text with each run of overlapping spans (sorted by start) replaced by `mask`."""
    # Finding a character takes as long as the text before it, so pieces are taken from chunks.
    piece = lambda chunks, start, end: F.substr(F.array_join(F.slice(chunks, F.floor(start / CHUNK).cast("int") + 1, (F.floor(end / CHUNK) - F.floor(start / CHUNK)).cast("int") + 1), ""), start % CHUNK + 1, end - start)
    reached = running(F.transform(spans, lambda x: x["end"]), lambda a, b: F.greatest(a, b))
    kept = lambda chunks, reach: F.transform(spans, lambda x, i: let(F.coalesce(F.get(reach, i - 1), F.lit(0)), lambda at: F.when(x["start"] < at, "").otherwise(F.concat(piece(chunks, at, x["start"]), F.lit(mask)))))
    return let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0)), lambda chunks: let(reached, lambda reach: F.concat(F.array_join(kept(chunks, reach), ""), piece(chunks, F.element_at(reach, -1), F.length(text)))))


def redact(documents: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """`documents` with every found secret in `text` replaced by `mask`; all other columns and rows stay as they are."""
    found = find_secrets(documents, text).withColumn("spans", merge_spans(F.col("known"), F.col("suspected")))
    clean = F.when(F.size("spans") > 0, _mask(F.col("text"), F.col("spans"), mask)).otherwise(F.col("row")[text])
    return found.select(*((clean if c == text else F.col("row")[c]).alias(c) for c in documents.columns))
