"""Secret scanning: known key shapes, and strings that look randomly drawn.

Known shapes are patterns. For the rest, every long run of key characters is
tested for randomness under the encoding it seems to use: how evenly it uses
the alphabet (chi-squared), how often it crosses the middle of the alphabet
(runs), and whether neighbouring symbols are related (serial correlation). A
string is cleared when the tests together reject randomness; within each band
of lengths, the share of true keys among the cleared ones is held down by the
Benjamini-Hochberg rule. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailyard.llm import corpus

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# The look-behind lets a match start only where a run starts, so long runs are read once.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

DIGITS, LOWER = "0123456789", corpus.UPPER.lower()
# Encoding, the strings it fits, its alphabet. The first that fits is used.
ENCODINGS = [
    ("hex", r"^([0-9a-f]+|[0-9A-F]+)$", DIGITS + "abcdef"),
    ("base32", r"^[A-Z2-7]+$", corpus.UPPER + "234567"),
    ("base36", r"^([0-9a-z]+|[0-9A-Z]+)$", DIGITS + LOWER),
    ("base64", r"^(?=.*[a-z])(?=.*[A-Z])", corpus.UPPER + LOWER + DIGITS + "+/"),
]
BINS_PER_UNIT, MOST_BINS = 20, 1000
SPAN = "struct<start:int,kind_no:int,kind:string,stop:int>"


def spans(text: Column, pattern: str, kind: str, kind_no: int, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, kind_no, kind, stop), in code points.

    Splitting at the same pattern gives the text between the matches, so their
    lengths in turn give every position. Matches whose ``group`` is shorter
    than ``least`` are dropped after matching.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.zip_with(
        found,
        F.zip_with(F.split(text, pattern, -1), judged, lambda gap, g: F.struct(F.length(gap).alias("gap"), F.length(g).alias("n"))),
        lambda match, step: F.struct(F.length(match).alias("size"), step["gap"].alias("gap"), step["n"].alias("n")),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        span = F.struct(
            begin.alias("start"), F.lit(kind_no).alias("kind_no"), F.lit(kind).alias("kind"), (begin + step["size"]).alias("stop")
        )
        return F.struct(
            (begin + step["size"]).alias("at"),
            F.when(step["n"] >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"),
        )

    listed = F.aggregate(F.filter(steps, lambda s: s["size"].isNotNull()), start, add, lambda state: state["found"])
    return F.when(F.size(found) > 0, listed).otherwise(F.array().cast(f"array<{SPAN}>"))


def normal_tail(z: Column) -> Column:
    """P(Z > z) of the standard normal distribution, to about 0.0002."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * z * z * z)))


def bind(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, v: a + v)


def randomness(value: Column) -> Column:
    """p-value of the hypothesis that the string was drawn at random; null without an encoding."""
    letters = F.lit(None).cast("string")
    for _, shape, alphabet in reversed(ENCODINGS):
        letters = F.when(value.rlike(shape), F.lit(alphabet)).otherwise(letters)
    return bind(letters, lambda found: F.when(found.isNotNull(), alphabet_randomness(value, found)))


def alphabet_randomness(value: Column, letters: Column) -> Column:
    """p-value of the hypothesis that the string was drawn at random from the alphabet ``letters``."""
    # One spelling for each symbol: URL-safe base64 as plain, other encodings in the alphabet's case.
    plain = F.translate(value, "-_", "+/")
    same_case = F.when(F.length(letters) == 64, plain).when(F.length(letters) == 32, value).otherwise(F.lower(value))
    codes = F.transform(
        F.filter(F.split(same_case, ""), lambda c: c != ""), lambda c: (F.position(c, letters) - 1).cast("double")
    )
    cells = F.length(letters).cast("double")
    return bind(codes, lambda xs: combined_p_value(xs, cells))


def combined_p_value(xs: Column, cells: Column) -> Column:
    """Three randomness tests of the symbol numbers ``xs``, combined by Fisher's method."""
    n, middle = F.size(xs).cast("double"), (cells - 1) / 2
    # Chi-squared against an even use of the alphabet, by the cube-root normal approximation.
    squares = total(F.transform(F.array_distinct(xs), lambda x: F.pow(F.size(F.filter(xs, lambda y: y == x)), F.lit(2.0))))
    spread = 2 / (9 * (cells - 1))
    uneven = (F.cbrt((squares * cells / n - n) / (cells - 1)) - (1 - spread)) / F.sqrt(spread)
    # How often neighbours lie on different sides of the middle of the alphabet.
    pairs = F.zip_with(
        F.slice(xs, F.lit(1), F.size(xs) - 1), F.slice(xs, F.lit(2), F.size(xs) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    )
    turns = total(F.transform(pairs, lambda p: ((p["a"] > middle) != (p["b"] > middle)).cast("double")))
    crossing = F.abs(turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    # Correlation of neighbours; mean and variance of an even draw are known.
    products = total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)))
    related = F.abs(products) / ((cells * cells - 1) / 12 * F.sqrt(n - 1))
    tails = [normal_tail(uneven), 2 * normal_tail(crossing), 2 * normal_tail(related)]
    half = F.lit(0.0)
    for p in tails:
        half = half - F.log(F.greatest(F.least(p, F.lit(1.0)), F.lit(1e-100)))
    return F.exp(-half) * (1 + half + half * half / 2)


def key_symbols(run: Column) -> Column:
    """The run's symbols of its encoding: in one case only, marks join parts and aren't among them."""
    return F.when(run.rlike("[a-z]") & run.rlike("[A-Z]"), run).otherwise(F.translate(run, "-_+/", ""))


def candidates(text: Column) -> Column:
    """Long runs of key characters with letters, and not mostly marks as ruled lines are: (span, p)."""
    runs = F.filter(
        F.zip_with(
            spans(text, CANDIDATE, "random", 4),
            F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)),
            lambda span, run: F.struct(span.alias("span"), key_symbols(run).alias("run")),
        ),
        lambda r: r["run"].rlike("[A-Za-z]") & (2 * F.length(r["run"]) >= r["span"]["stop"] - r["span"]["start"]),
    )
    return F.transform(runs, lambda r: F.struct(r["span"].alias("span"), randomness(r["run"]).alias("p")))


def length_band(size: Column) -> Column:
    """Strings are judged among those of like length: 16-31 characters, 32-63, and so on up to 2^30."""
    return F.least(F.floor(F.log2(size)), F.lit(30)).cast("int")


def p_bin(p: Column) -> Column:
    """Bin of the p-value on a logarithmic scale, 0 for the largest; at most MOST_BINS + 1 bins."""
    return F.least(F.floor(-F.log(F.greatest(p, F.lit(1e-100))) * BINS_PER_UNIT), F.lit(MOST_BINS)).cast("int")


def cleared_bins(tested: DataFrame, false_share: float) -> dict[int, int]:
    """For each length band, the first bin whose strings are cleared as not random.

    Counts per band and bin give the step-up rule of Benjamini and Hochberg
    with bin edges as p-values: at most 31 rows reach the driver.
    """
    bins = tested.groupBy("band", "bin").agg(F.count("*").alias("n"))
    band = Window.partitionBy("band")
    ranked = bins.withColumn("all", F.sum("n").over(band)).withColumn("below", F.sum("n").over(band.orderBy(F.desc("bin"))))
    # The p-values in a bin are at most exp(-bin / BINS_PER_UNIT).
    passed = F.exp(-F.col("bin") / BINS_PER_UNIT) <= false_share * F.col("below") / F.col("all")
    return {r["band"]: r["bin"] for r in ranked.where(passed).groupBy("band").agg(F.min("bin").alias("bin")).collect()}


def joined(found: Column) -> Column:
    """kind:start:end of each span, comma-joined, by start and then kind."""
    parts = F.transform(F.array_sort(found), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string")))
    return F.array_join(parts, ",")


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Find secrets in every text.

    Returns doc_id, n_assign, n_access, n_hex, base (the spans of known
    shapes) and found (those and the random strings outside them), as arrays
    of (start, kind_no, kind, stop) counted in code points, end exclusive.
    ``false_share`` bounds the expected share of random strings among those
    cleared, per band of lengths. Missing and empty texts have no spans; other
    columns are ignored; repeated rows are each reported.
    """
    text = F.col("text")
    kinds = [
        spans(text, ASSIGN, "assign", 1, group=2, least=6).alias("assign"),
        spans(text, ACCESS, "access", 2).alias("access"),
        spans(text, HEX, "hex", 3).alias("hex"),
    ]
    scanned = corpus.stored(
        docs.select("doc_id", corpus.whole_text().alias("text")).select("doc_id", *kinds, candidates(text).alias("tested")), "secrets"
    )
    strings = scanned.select(F.explode("tested").alias("t")).select(
        length_band(F.col("t.span.stop") - F.col("t.span.start")).alias("band"), p_bin(F.col("t.p")).alias("bin")
    )
    first_cleared = F.lit(MOST_BINS + 1)
    size = lambda t: t["span"]["stop"] - t["span"]["start"]
    limits = cleared_bins(strings, false_share)

    def random_string(t: Column) -> Column:
        limit = first_cleared
        for band, first in limits.items():
            limit = F.when(length_band(size(t)) == band, first).otherwise(limit)
        inside = F.exists("base", lambda b: (b["start"] < t["span"]["stop"]) & (t["span"]["start"] < b["stop"]))
        return (p_bin(t["p"]) < limit) & ~inside

    added = F.transform(F.filter("tested", random_string), lambda t: t["span"])
    return (
        scanned.withColumn("base", F.concat("assign", "access", "hex"))
        .withColumn("found", F.concat("base", added))
        .select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")], "base", "found")
    )


def run_secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per kind, a digest of the known-shape spans, and all spans as text."""
    found = find_secrets(corpus.read_documents(spark, base_dir))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("found")).alias("spans")
    )
