"""Allow and block rules for urls, looked up in a cascade of Bloom filters instead of a join.

A rule names a host, with all of its subdomains, and the start of a path. A url
can only match a rule that equals one of its keys: a suffix of its host's
labels followed by a prefix of its path. The keys of all urls of the corpus
are known, so a cascade of filters can answer for them without error: the
first filter holds the rules, the second the keys that pass the first but are
no rules, the third the rules that pass the second, and so on until a filter
lets nothing wrong through. The filters are small enough to be constants of the
plan, so judging urls is a map over the table.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.session import materialize, work_dir

MAX_FILTER_BYTES = 64 << 20


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its number among the levels, its hash functions and its bits, 64 in each word."""

    number: int
    hashes: int
    words: list[int]

    def holds(self, key: Column) -> Column:
        """Whether ``key`` passes the filter."""
        bits = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        found = F.lit(True)
        for place in _places(key, self.number, self.hashes, 64 * len(self.words)):
            found = found & (F.getbit(F.get(bits, F.shiftright(place, 6).cast("int")), (place % 64).cast("int")) == 1)
        return found


@dataclass(frozen=True)
class Cascade:
    """Filters that hold listed keys and the false positives of the level before in turn."""

    levels: list[Level]

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is listed; exact for every key the cascade was built over."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(~level.holds(key), F.lit(level.number % 2 == 1)).otherwise(answer)
        return answer


def build_cascade(universe: DataFrame, listed: DataFrame) -> Cascade:
    """Encode which keys are ``listed``, without error for all keys of both tables (one string column ``key`` each).

    Null keys are ignored and repeated keys count once. An empty list gives a
    cascade that contains nothing. The filters of a level are gathered on the
    driver; their size follows the listed keys and the false positives, and a
    list too long for ``MAX_FILTER_BYTES`` raises a ``ValueError``.
    """
    folder = work_dir(universe.sparkSession, "cascade")
    marked = universe.select("key", F.lit(0).alias("listed")).union(listed.select("key", F.lit(1).alias("listed")))
    marked = marked.filter("key IS NOT NULL").groupBy("key").agg(F.max("listed").alias("listed"))
    left, levels = materialize(marked, f"{folder}/keys"), []
    while True:
        side = 1 - len(levels) % 2
        sizes = {r["listed"]: r["count"] for r in left.groupBy("listed").count().collect()}
        held, others = sizes.get(side, 0), sizes.get(1 - side, 0)
        if levels and not held:
            return Cascade(levels)
        level = _build_level(left.filter(F.col("listed") == side), len(levels), held, others)
        levels.append(level)
        if not others:
            return Cascade(levels)
        passed = (F.col("listed") == side) | level.holds(F.col("key"))
        left = materialize(left.filter(passed), f"{folder}/passed-{level.number}")


def _build_level(keys: DataFrame, number: int, held: int, others: int) -> Level:
    """A filter of ``held`` keys; the first lets through about as many of the ``others`` as it holds, later ones half."""
    rate = min(0.5, math.sqrt(0.5) * max(held, 1) / max(others, 1)) if number == 0 else 0.5
    hashes = max(1, round(-math.log2(rate)))
    size = 64 * math.ceil(max(held, 1) * hashes * 1.4427 / 64)
    if size > 8 * MAX_FILTER_BYTES:
        raise ValueError(f"{held} keys need a filter of {size // 8} bytes; the limit is {MAX_FILTER_BYTES}")
    places = keys.select(F.explode(F.array(*_places(F.col("key"), number, hashes, size))).alias("place"))
    word, bit = F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, CAST(place % 64 AS INT))")
    words = [0] * (size // 64)
    for row in places.groupBy(word).agg(F.bit_or(bit).alias("bits")).collect():
        words[row["word"]] = row["bits"]
    return Level(number, hashes, words)


def _places(key: Column, number: int, hashes: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(64 * number + i)), F.lit(size).cast("bigint")) for i in range(hashes)]


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``action`` (``allow`` or ``block``). A
    rule fits its host and all subdomains if the url's path starts with the
    rule's. ``rule`` is host and path in one string. A url that no rule fits
    has a null ``rule`` and the ``default`` verdict. A null url, or one without
    ``://``, has an empty host and path. A rule listed with both actions
    blocks; nulls in a rule count as empty strings and an empty host fits
    nothing. Input columns named like the added ones are replaced.
    """
    listed = rules.select(
        _lower(F.coalesce("host", F.lit(""))).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "action"
    ).filter("host <> ''")
    lengths = sorted(r[0] for r in listed.select(F.length("path")).distinct().collect())
    url = F.coalesce(F.col(url_col), F.lit(""))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(
        *kept, _lower(F.regexp_extract(url, URL_PARTS, 1)).alias("host"), F.regexp_extract(url, URL_PARTS, 2).alias("path")
    )
    universe = parts.select("host", "path").distinct().select(F.explode(_keys(lengths)).alias("key"))
    rule_key = F.concat("host", "path").alias("key")
    cascades = {
        action: build_cascade(universe, listed.filter(F.col("action") == action).select(rule_key)) for action in ("block", "allow")
    }
    fits = F.filter(_keys(lengths), lambda key: cascades["block"].contains(key) | cascades["allow"].contains(key))
    ruled = parts.withColumn("rule", F.get(fits, F.lit(0)))
    verdict = F.when(F.col("rule").isNull(), default).when(cascades["block"].contains(F.col("rule")), "block").otherwise("allow")
    return ruled.withColumn("verdict", verdict)


#: Host and path of a url: from the first ``://`` up to ``/``, ``?``, ``#`` or the end, and on up to ``?``, ``#`` or the end.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _lower(text: Column) -> Column:
    """Lower-case the letters A to Z only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _keys(lengths: list[int]) -> Column:
    """Every rule that could fit ``host`` and ``path``, longest first, for rules with paths of these ``lengths``."""
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(hosts, lambda host: F.transform(starts, lambda n: F.concat(host, F.col("path").substr(F.lit(1), n)))))
    longest = F.sort_array(F.transform(keys, lambda key: F.struct(F.length(key).alias("length"), key.alias("key"))), asc=False)
    return longest["key"]
