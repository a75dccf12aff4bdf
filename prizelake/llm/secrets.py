"""Secret scans: fixed patterns, and character Markov models for the rest.

Patterns find assigned passwords and keys, access key ids and long hexadecimal
runs.  Other long tokens are judged by first-order Markov models over their
characters: one of ordinary identifiers, and one of random strings for each common
alphabet.  A token whose log-likelihood ratio between the best random model and
the ordinary one is high enough is reported too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prizelake.session import stored

#: Kind, pattern, group that must be long enough, its least length.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
_TOKEN = ("markov", r"[A-Za-z0-9+/_=-]{16,}", 0, 16)
_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
_ALPHABET = _UPPER + _LOWER + _DIGITS + "+/_=-"
_SIDE = len(_ALPHABET) + 1  # place 0 stands for any other character
#: The alphabets in which keys are commonly written.
RANDOM_ALPHABETS = {"upper": _UPPER + _DIGITS, "lower": _LOWER + _DIGITS, "mixed": _UPPER + _LOWER + _DIGITS,
                    "base64": _UPPER + _LOWER + _DIGITS + "+/_-"}
_ORDINARY = "ordinary"
_MATCHES = "array<struct<turn:int,kind:string,gap:int,length:int,long_enough:boolean,value:string>>"


def _matches(text: Column, turn: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost matches that don't overlap, each with the length of the text
    between it and the match before."""
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
                         F.transform(F.split(text, pattern, -1), F.length).alias("gap"))
    matches = F.transform(F.filter(found, lambda m: m["whole"].isNotNull()), lambda m: F.struct(
        F.lit(turn).alias("turn"), F.lit(kind).alias("kind"), m["gap"].alias("gap"), F.length(m["whole"]).alias("length"),
        (F.length(m["value"]) >= least).alias("long_enough"), F.when(F.lit(kind == _TOKEN[0]), m["value"]).alias("value")))
    return F.when(text.rlike(pattern), matches).otherwise(F.array().cast(_MATCHES))


def _steps(token: Column) -> Column:
    """For each neighbouring pair of characters, its cell in a square table."""
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(_ALPHABET), c))
    pairs = F.greatest(F.length(token) - 1, F.lit(0))
    return F.zip_with(F.slice(codes, F.lit(1), pairs), F.slice(codes, F.lit(2), pairs), lambda a, b: a * _SIDE + b)


def random_strings(spark: SparkSession, number: int, length: int = 32) -> DataFrame:
    """``label, value``: ``number`` random strings over each common alphabet, the same in every run."""
    alphabets = F.explode(F.create_map(*(F.lit(x) for item in RANDOM_ALPHABETS.items() for x in item))).alias("label", "letters")
    pick = lambda i: F.substring(F.col("letters"), (F.pmod(F.xxhash64("id", "label", i), F.length("letters")) + 1).cast("int"), F.lit(1))
    return (spark.range(number).select("id", alphabets)
            .select("label", F.array_join(F.transform(F.sequence(F.lit(1), F.lit(length)), pick), "").alias("value")))


def ordinary_identifiers(docs: DataFrame, sample: int) -> DataFrame:
    """``label, value``: ``sample`` runs of neighbouring words from at most as many
    documents, joined the way names, paths and numbered items are written."""
    words = (docs.where(F.length("text") > 0).select("doc_id", "text").orderBy(F.xxhash64("doc_id", "text")).limit(sample)
             .select(F.regexp_extract_all("text", F.lit(r"\b[A-Za-z]{2,15}\b"), F.lit(0)).alias("words")).where(F.size("words") > 0))
    few = (words.select(F.col("words"), F.explode(F.sequence(F.lit(1), F.size("words"), F.lit(3))).alias("at"))
           .select(F.slice("words", F.col("at"), F.lit(3)).alias("few")).distinct().orderBy(F.xxhash64("few"), "few").limit(sample))
    number = F.pmod(F.xxhash64("few"), F.lit(100_000_000)).cast("string")
    joined = lambda by: F.array_join("few", by)
    return few.select(F.lit(_ORDINARY).alias("label"), F.explode(F.array(
        joined("_"), joined("-"), joined("/"), joined(""), F.upper(joined("_")), F.array_join(F.transform("few", F.initcap), ""),
        F.concat_ws("_", joined("_"), F.substring(number, 1, 4)), F.concat_ws("-", F.substring(number, 1, 4), F.substring(number, 5, 2), number))).alias("value"))


def log_ratios(samples: DataFrame, backing: float = 5.0) -> dict[str, list[float]]:
    """``samples(label, value)`` → for each random label and cell, how much likelier
    (natural log) the step is in its strings than in ordinary identifiers.

    After a character seen in few samples, the next one is judged mostly by its
    overall frequency, which counts as ``backing`` steps."""
    counts = {label: [0.0] * _SIDE ** 2 for label in (_ORDINARY, *RANDOM_ALPHABETS)}
    for row in (samples.select("label", F.explode(_steps(F.col("value"))).alias("step"))
                .groupBy("label", "step").count().collect()):  # at most one table of cells for each label
        counts[row["label"]][row["step"]] += row["count"]
    logs = {}
    for label, cells in counts.items():
        overall = [(sum(cells[b::_SIDE]) + 0.5) / (sum(cells) + 0.5 * _SIDE) for b in range(_SIDE)]
        after = [sum(cells[a * _SIDE:(a + 1) * _SIDE]) for a in range(_SIDE)]
        logs[label] = [math.log((n + backing * overall[i % _SIDE]) / (after[i // _SIDE] + backing)) for i, n in enumerate(cells)]
    ordinary = logs.pop(_ORDINARY)
    return {label: [a - b for a, b in zip(cells, ordinary)] for label, cells in logs.items()}


def randomness(token: Column, ratios: dict[str, list[float]]) -> Column:
    """Log-likelihood ratio of a token between its best random model and the ordinary one."""
    def ratio(cells: list[float]) -> Column:
        table = F.split(F.lit(" ".join(map(str, cells))), " ").cast("array<double>")  # one constant, not thousands
        return F.aggregate(_steps(token), F.lit(0.0), lambda total, step: total + F.get(table, step))

    return F.greatest(*map(ratio, ratios.values()))


def train(docs: DataFrame, sample: int = 2000, false_share: float = 0.001, least_ratio: float = 12.0) -> tuple[dict[str, list[float]], float]:
    """The models' log ratios and the cut above which a token counts as random.

    Half of the labelled strings teach the models.  The cut lets at most about
    ``false_share`` of the other half's ordinary identifiers pass, and is never
    below ``least_ratio``.  ``sample`` bounds the documents whose words make
    identifiers, and the random strings of each alphabet."""
    samples = stored(random_strings(docs.sparkSession, sample).unionByName(ordinary_identifiers(docs, sample)), "secret-samples")
    taught = F.pmod(F.xxhash64("value"), F.lit(2)) == 0
    ratios = log_ratios(samples.where(taught))
    cut = (samples.where(~taught & (F.col("label") == _ORDINARY) & (F.length("value") >= _TOKEN[3]))
           .agg(F.percentile_approx(randomness(F.col("value"), ratios), 1 - false_share, 10_000)).first()[0])
    return ratios, max(least_ratio, cut or 0.0)


def scan_secrets(docs: DataFrame, sample: int = 2000) -> DataFrame:
    """One row per row of ``docs(doc_id, text, ...)``: ``doc_id, n_assign,
    n_access, n_hex, base_sha256, spans``.

    ``spans`` lists every finding as ``kind:start:end``, ordered by start and
    kind; ``base_sha256`` is the digest of that list without the kind ``markov``.
    A long token is a ``markov`` finding when no pattern touches it and the models,
    trained on at most ``sample`` documents' words, call it random.  Null and empty
    texts have no findings; an empty table gives an empty result; repeated rows
    each get a row; other columns are not read."""
    text = F.coalesce("text", F.lit(""))
    ratios, cut = train(docs, sample)
    matches = F.concat(*(_matches(text, i, *p) for i, p in enumerate((*PATTERNS, _TOKEN))))
    found = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", matches.alias("matches"))
             .select("row", "doc_id", F.posexplode_outer("matches").alias("nth", "m")).select("row", "doc_id", "nth", "m.*"))
    # A match begins where the pieces between matches and the matches before it end.
    so_far = Window.partitionBy("row", "turn").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    spans = (found.repartition("row").withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int"))
             .withColumn("start", F.col("end") - F.col("length")).where("long_enough OR nth IS NULL OR nth = 0"))
    before = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    base = F.col("long_enough") & (F.col("turn") < len(PATTERNS))
    touched = ((F.max(F.when(base, F.col("end"))).over(before) > F.col("start"))
               | (F.min(F.when(base, F.col("start"))).over(after) < F.col("end")))
    judged = (spans.withColumn("base", F.coalesce(base, F.lit(False))).withColumn("touched", F.coalesce(touched, F.lit(False)))
              .withColumn("random", F.when(F.col("long_enough") & ~F.col("base") & ~F.col("touched"),
                                           randomness(F.col("value"), ratios) >= cut)))
    span = F.struct("start", "turn", "kind", "end")
    told = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    lists = judged.groupBy("row", "doc_id").agg(F.collect_list(F.when(F.col("base"), span)).alias("base"),
                                                F.collect_list(F.when(F.col("random"), span)).alias("random"))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return lists.select(
        "doc_id", *(number(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS), F.sha2(told(F.col("base")), 256).alias("base_sha256"),
        told(F.concat("base", "random")).alias("spans"))
