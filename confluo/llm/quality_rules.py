"""Rule-based quality filter that also judges the host a document comes from.

Each document is measured by a few rules.  Their failures are added up by host, and each
host's failure rate is shrunk towards the rate of the whole corpus by a beta prior fitted to
all hosts, so a host with three documents is not condemned for one of them.  The
verdict goes back to the documents: those of a suspect host are held to stricter
limits.  A clean document passes wherever it comes from.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confluo.llm.columns import helper_columns
from confluo.session import checkpoint_root, run_folder

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Limits:
    """A document fails beyond these; the strict ones hold for documents of suspect hosts."""

    least_words: int = 50
    most_repeated: float = 0.5  # of words, in windows that occur again
    most_symbols: float = 0.1  # for each word
    strict_repeated: float = 0.3
    strict_symbols: float = 0.05
    suspect_rate: float = 0.6  # shrunken failure rate from which a host is suspect


def measure(text: str | None, window: int = 3) -> tuple[int, int, int, int, int]:
    """``MEASURES`` of a whole text; all 0 for a null text."""
    if not text:
        return 0, 0, 0, 0, 0
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    if not n:
        return 0, 0, len(raw) - len(raw.translate(None, SYMBOLS)), 0, 0
    word_chars = len(text) - (len(raw) - len(raw.translate(None, SPACES)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    windows = list(zip(*(words[i:] for i in range(window))))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen: dict[tuple, int] = {}
        again = [False] * len(windows)
        for i, w in enumerate(windows):
            first = seen.setdefault(w, i)
            if first != i:
                again[first] = again[i] = True
        end = 0  # words before it are counted
        for i, hit in enumerate(again):
            if hit:
                repeated += i + window - max(i, end)
                end = i + window
    return n, word_chars, symbols, len(lines) - len(set(lines)), repeated


def _measures():
    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES), dtype="int64")

    return of


def host_rates(judged: DataFrame, suspect_rate: float) -> DataFrame:
    """``_host, host_failure_rate, host_suspect`` from rows of ``_host`` and boolean ``_failed``.

    The prior's mean is the corpus rate; its weight comes from how far the hosts' rates
    scatter beyond what chance explains (method of moments), as one row of sums.
    """
    hosts = judged.groupBy("_host").agg(F.count("*").alias("_n"), F.sum(F.col("_failed").cast("long")).alias("_f"))
    total = hosts.agg(F.sum("_n").alias("n"), F.sum("_f").alias("f"), F.count("*").alias("hosts"),
                      F.sum(F.col("_f") * F.col("_f") / F.col("_n")).alias("squares"),
                      F.sum(F.col("_n") * F.col("_n")).alias("n2")).first()
    n = total["n"] or 0
    rate = (total["f"] / n) if n else 0.0
    noise = rate * (1 - rate)
    weight = 1.0
    if n and total["hosts"] > 1 and noise > 0:
        between = total["squares"] - n * rate * rate  # weighted squares of the hosts' rates about the mean
        spread = (between - (total["hosts"] - 1) * noise) / (n - total["n2"] / n)
        weight = min(max(noise / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    posterior = (F.col("_f") + F.lit(weight * rate)) / (F.col("_n") + F.lit(weight))
    return hosts.select("_host", posterior.alias("host_failure_rate"),
                        (posterior >= suspect_rate).alias("host_suspect"))


@helper_columns("_m", "_host", "_known", "_failed")
def judge_documents(docs: DataFrame, text: str = "text", host: str = "source", *,
                    limits: Limits = Limits(), keep_text: bool = True) -> DataFrame:
    """``docs`` with the measures, ``base_failed``, ``host_failure_rate``, ``host_suspect`` and ``kept``.

    ``base_failed``: under 50 words, or over half of them in three-word windows that occur
    again.  ``kept`` is false for these, and for texts with too many symbols.  Null and
    empty texts fail for want of words.  Rows without a host share the host null.  Repeated
    rows are judged alike; columns of the same names are replaced.
    """
    checkpoint_root(docs.sparkSession)
    m = F.col("_m")
    per_word = F.greatest(F.col("_m.n_words"), F.lit(1))
    measured = (docs.withColumn("_m", _measures()(F.col(text))).withColumn("_host", F.col(host))
                .withColumn("base_failed", (m["n_words"] < limits.least_words)
                            | (m["n_repeat_words"] > limits.most_repeated * m["n_words"]))
                .withColumn("_failed", F.col("base_failed") | (m["n_symbols"] > limits.most_symbols * per_word)))
    measured = (measured if keep_text else measured.drop(text)).checkpoint()
    # as a written table the hosts have a known size: Spark broadcasts few of them and never moves the texts
    folder = run_folder(docs.sparkSession, "hosts")
    host_rates(measured.select("_host", "_failed"), limits.suspect_rate).write.parquet(folder)
    hosts = docs.sparkSession.read.parquet(folder)
    strict = F.col("host_suspect") & ((m["n_repeat_words"] > limits.strict_repeated * per_word)
                                      | (m["n_symbols"] > limits.strict_symbols * per_word))
    hosts = hosts.withColumnRenamed("_host", "_known")
    return (measured.drop("host_failure_rate", "host_suspect")
            .join(hosts, F.col("_host").eqNullSafe(F.col("_known")), "left")
            .withColumns({x: m[x] for x in MEASURES})
            .withColumn("kept", ~F.col("_failed") & ~strict)
            .drop("_m", "_host", "_known", "_failed"))
