"""Judge URLs by allow and block rules without trying every rule on every URL.

Each rule is a regular expression that needs certain literal tokens. It is indexed under the
one that the URLs use least; a URL's tokens fetch the rules under them, and only those run
their expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaline.llm.text import lower_ascii

TOKENS = r"[^\p{L}\p{N}]+"


@dataclass(frozen=True)
class Rule:
    """``regex`` is searched in host and path; ``tokens`` are whole words that it cannot match without."""

    name: str
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    is_site: bool = False


def site_rule(verdict: str, name: str) -> Rule:
    """A rule such as ``example.org/en/1``: the host and all its subdomains, paths that start so."""
    host, _, path = name.partition("/")
    whole = f"{host} {path.rpartition('/')[0]}".lower()  # the last part of the path may go on in a URL
    tokens = tuple(t for t in re.split(r"[\W_]+", whole) if t)
    return Rule(name, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}", tokens, True)


def word_rule(word: str) -> Rule:
    """Block URLs that hold ``word`` between separators."""
    return Rule(word, "block", rf"(?i)(?<![\p{{L}}\p{{N}}]){re.escape(word)}(?![\p{{L}}\p{{N}}])", (word,))


#: Words of sites that are useless or harmful as training text.
BLOCKED_WORDS = (
    "adult", "porn", "xxx", "escort", "casino", "poker", "gambling", "bets", "betting", "pills", "viagra", "cialis", "warez", "torrent", "spam", "ads",
)
WORD_RULES = tuple(word_rule(w) for w in BLOCKED_WORDS)


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def judged(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` added.

    Among site rules the longest name wins, and any of them beats the other rules. ``rule`` names
    the winner, whatever its kind; it is null, and the verdict ``allow``, where no rule fits. A
    URL that is null or lacks ``://`` has an empty host and path and fits no rule. Repeated URLs
    are judged alike. Existing columns of the added names are replaced. The rules are a list on
    the driver, so their index is small enough to broadcast.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    address = F.concat("host", "path")
    if not rules:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})

    spark = pages.sparkSession
    listed = spark.createDataFrame(
        [(i, r.name, r.verdict, r.regex, [t.lower() for t in r.tokens], r.is_site) for i, r in enumerate(rules)],
        "id int, rule string, verdict string, regex string, tokens array<string>, is_site boolean",
    )
    keys = listed.select("id", F.explode("tokens").alias("token"))
    words = pages.select(address.alias("address")).select(
        "address", F.explode(F.array_distinct(F.split(F.lower("address"), TOKENS))).alias("token")
    )
    uses = words.join(F.broadcast(keys.select("token").distinct()), "token").groupBy("token").count()
    index = keys.join(F.broadcast(uses), "token").groupBy("id").agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    rank = F.struct("is_site", F.length("rule").alias("length"), "id", "rule", "verdict")
    fits = (
        words.join(F.broadcast(index.join(listed, "id")), "token")
        .filter(F.expr("address rlike regex"))
        .groupBy("address").agg(F.max(rank).alias("best"))
    )
    return pages.select(F.struct("*").alias("page"), address.alias("address")).join(fits, "address", "left").select(
        "page.*", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    )
