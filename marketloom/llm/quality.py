"""Document quality rules, and verdicts that weigh a document's own failures with those of its host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.storage import stored

SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WHITE_SPACE = " \t\n\x0b\x0c\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def measure_text(
    docs: DataFrame,
    text_col: str = "text",
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_symbol_rate: float = 0.1,
    max_dup_line_rate: float = 0.3,
) -> DataFrame:
    """``docs`` with a struct ``__quality`` of what the rules measure in each whole text, and ``__excess``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words inside three-word windows that the text holds
    twice or more) and ``base_failed``: too few words, or too many repeated.
    A null text counts as one without words.

    ``__excess`` says how far symbols per word and the share of repeated lines
    exceed their limits: the product of both ratios, where one within its limit
    counts as 1.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    steps = docs.select(
        *(docs[c] for c in docs.columns),
        F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACES, -1)).alias("__words"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).alias("__symbols"),
        lines.alias("__text_lines"),
    )

    words = F.col("__words")
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    steps = steps.withColumn("__windows", F.when(F.size(words) > 3, windows))

    # Equal windows stand side by side once sorted; texts without any skip the sort.
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    placed = F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    steps = steps.withColumn("__sorted", F.when(repeats, F.sort_array(placed)))

    def at(i: Column) -> Column:
        return F.get("__sorted", i)["h"]

    found_twice = F.filter(
        "__sorted", lambda w, i: w["h"].eqNullSafe(at(i - 1)) | w["h"].eqNullSafe(at(i + 1))
    )
    covered = F.array_distinct(
        F.flatten(F.transform(found_twice, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))
    )
    steps = steps.withColumn("__repeated", F.when(F.col("__sorted").isNull(), 0).otherwise(F.size(covered)))

    n_words = F.size("__words").cast("long")
    repeated = F.col("__repeated").cast("long")
    n_lines = F.size("__text_lines")
    n_dup_lines = n_lines - F.size(F.array_distinct("__text_lines"))
    symbol_excess = F.col("__symbols") / F.greatest(n_words, F.lit(1)) / max_symbol_rate
    line_excess = n_dup_lines / F.greatest(n_lines, F.lit(1)) / max_dup_line_rate
    return steps.select(
        *docs.columns,
        F.struct(
            n_words.alias("n_words"),
            F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
            F.col("__symbols").cast("long").alias("n_symbols"),
            n_dup_lines.cast("long").alias("n_dup_lines"),
            repeated.alias("n_repeat_words"),
            ((n_words < min_words) | (100 * repeated > max_repeat_percent * n_words)).alias("base_failed"),
        ).alias("__quality"),
        (F.greatest(symbol_excess, F.lit(1.0)) * F.greatest(line_excess, F.lit(1.0))).alias("__excess"),
    )


def host_verdicts(measured: DataFrame, host_col: str, *, max_failure_rate: float = 0.8) -> DataFrame:
    """``(host, n_docs, n_failed, failure_rate, host_failed)`` for every host, null included.

    A document counts as failed if it fails any rule: the base rules, the limit
    on symbols or that on repeated lines.
    The rate is shrunk towards the corpus: a beta prior is fitted to the hosts'
    own rates by their mean and variance, so a host with few documents is not
    judged by them alone.  A host fails above ``max_failure_rate``.
    """
    hosts = stored(
        measured.groupBy(F.col(host_col).alias("host")).agg(
            F.count("*").alias("n_docs"), F.count_if(F.col("__quality.base_failed") | (F.col("__excess") > 1)).alias("n_failed")
        ),
        "hosts",
    )
    alpha, beta = beta_prior(hosts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return hosts.withColumn("failure_rate", rate).withColumn("host_failed", rate > max_failure_rate)


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution of hosts' failure rates, by the method of moments.

    The part of the variance that small hosts show by chance is taken off.
    Without hosts, or where all have one rate, the prior weighs a hundred
    documents at most and one at least.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, by_chance = hosts.agg(
        F.sum("n_failed") / F.sum("n_docs"), F.var_pop(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    mean = min(max(0.5 if mean is None else mean, 0.001), 0.999)
    spread = mean * (1 - mean)
    between = max((variance or 0.0) - spread * (by_chance or 0.0), spread / 101)
    weight = min(max(spread / between - 1, 1.0), 100.0)
    return mean * weight, (1 - mean) * weight


def judge_documents(
    docs: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    *,
    max_failure_rate: float = 0.8,
    **limits,
) -> DataFrame:
    """``docs`` with two more columns: the struct ``__quality`` and the boolean ``__kept``.

    A document that fails the base rules goes, and so does every document of a
    failing host.  One with too many symbols or repeated lines goes if the odds
    of a failure at its host, times the cube of its own excess, are above one:
    a slight excess is forgiven at a clean host, a gross one hardly anywhere.
    Every row gets a verdict, whatever its columns hold; repeated rows get the
    same one.
    """
    measured = stored(measure_text(docs, text_col, **limits), "quality")
    hosts = host_verdicts(measured, host_col, max_failure_rate=max_failure_rate)
    hosts = hosts.select(
        F.col("host").alias("__host"), F.col("failure_rate").alias("__rate"), F.col("host_failed").alias("__host_failed")
    )
    joined = measured.join(hosts, measured[host_col].eqNullSafe(hosts["__host"]), "left")
    odds = F.col("__rate") / (1 - F.col("__rate"))
    junk = (F.col("__excess") > 1) & (odds * F.pow("__excess", F.lit(3)) > 1)
    kept = ~(F.col("__quality.base_failed") | F.col("__host_failed") | junk)
    return joined.select(*docs.columns, "__quality", kept.alias("__kept"))


def drop_poor_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` that the rules and their hosts' verdicts keep."""
    return judge_documents(docs, text_col, host_col, **options).where("__kept").select(*docs.columns)
