"""URL filter: rules by host and path, and a Bloom filter cascade for long lists of hosts.

A Bloom filter never misses a listed key but lets some others through. The cascade's first
level holds the listed keys, the second the keys of the corpus that wrongly pass the first,
the third the listed keys that wrongly pass the second, and so on until no key is misjudged.
As the levels are built over every key of the corpus, membership is exact for all of it, and
judging a row takes a few bit tests instead of a join. Only DataFrame functions are used."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (action, host, path): the host and its subdomains, for paths that start so.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

#: Words in the labels of hosts that sell, bet, track or fake.
SPAM_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")

#: The most bits in one level: 128 MB, which a session can hold as one value.
MOST_BITS = 1 << 30


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z as a-z; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as ``hostpath``, and its action; nulls if none does."""
    name = action = None
    for act, h, p in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        fits = ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
        name = F.when(fits, h + p) if name is None else name.when(fits, h + p)
        action = F.when(fits, act) if action is None else action.when(fits, act)
    return (F.lit(None).cast("string"), F.lit(None).cast("string")) if name is None else (name, action)


class Cascade:
    """Exact membership of a key in a listed set, for keys of a given universe."""

    def __init__(self, universe: DataFrame, listed: DataFrame, key: str = "key"):
        """``listed`` keys outside ``universe`` are of no effect. Nulls are no keys."""
        keys = universe.select(F.col(key).alias("key")).dropna().distinct()
        marked = listed.select(F.col(key).alias("key"), F.lit(True).alias("listed")).dropna().distinct()
        self.levels: list[tuple[DataFrame, int, int]] = []
        rest = keys.join(marked, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed")).checkpoint()
        n_all, n_in = rest.agg(F.count("*"), F.count_if("listed")).first()
        holds = True
        while n_in:
            # a first level that lets through about as many as are listed keeps the total smallest
            rate = min(0.5, max(1e-4, n_in / max(1, n_all - n_in) / 2)) if holds and not self.levels else 0.5
            hashes = max(1, round(-math.log2(rate)))
            bits = 64 * math.ceil(max(64, n_in * hashes / math.log(2)) / 64)
            if bits > MOST_BITS:
                raise ValueError(f"{n_in} keys need {bits} bits in one level; the limit is {MOST_BITS}")
            self.levels.append((self._level(rest.where(F.col("listed") == holds), bits, hashes, len(self.levels)), bits, hashes))
            # go on with what this level holds and what wrongly passes it
            rest = rest.where((F.col("listed") == holds) | self._passes(F.col("key"), len(self.levels) - 1)).checkpoint()
            holds = not holds
            n_all, n_in = rest.agg(F.count("*"), F.count_if(F.col("listed") == holds)).first()

    @staticmethod
    def _places(key: Column, bits: int, hashes: int, level: int) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(1000 * level + k), key), F.lit(bits)) for k in range(hashes)]

    def _level(self, keys: DataFrame, bits: int, hashes: int, level: int) -> DataFrame:
        """One row with the level's bits as an array of 64-bit words."""
        place = keys.select(F.explode(F.array(*self._places(F.col("key"), bits, hashes, level))).alias("place"))
        words = place.select((F.col("place") / 64).cast("bigint").alias("word"), F.expr("shiftleft(1L, cast(place % 64 as int))").alias("bits"))
        empty = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits"))
        full = words.unionByName(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        return full.agg(F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"]).alias("words")).checkpoint()

    def _passes(self, key: Column, level: int) -> Column:
        table, bits, hashes = self.levels[level]
        words = table.scalar()
        passed = F.lit(True)
        for place in self._places(key, bits, hashes, level):
            passed = passed & F.getbit(F.get(words, (place / 64).cast("int")), (place % 64).cast("int")).cast("boolean")
        return passed

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is listed: a key that stops at an even level, counted from 0, is not."""
        verdict = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            verdict = F.when(self._passes(key, level), verdict).otherwise(F.lit(level % 2 == 1))
        return F.coalesce(verdict, F.lit(False))


def spam_hosts(hosts: DataFrame, words: tuple[str, ...] = SPAM_WORDS) -> DataFrame:
    """The hosts that have one of ``words`` as a whole word of a label."""
    return hosts.where(F.col("host").rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)"))


def judge_urls(pages: DataFrame, listed: DataFrame | None = None, rules=RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id_col, host, path, rule, verdict)`` of every row.

    The longest fitting rule decides; without one, a url is blocked if its host is in
    ``listed(host)``, by default :func:`spam_hosts` of the table's own hosts, else allowed. A
    null url, or one without ``://``, has an empty host and path and is allowed. Repeated rows
    are each returned; other columns are ignored; an empty table gives no rows."""
    rows = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    hosts = rows.select("host").distinct()
    cascade = Cascade(hosts, spam_hosts(hosts) if listed is None else listed, "host")
    rule, action = matching_rule(F.col("host"), F.col("path"), rules)
    found = F.when(cascade.contains(F.col("host")), "block").otherwise("allow")
    return rows.select(id_col, "host", "path", rule.alias("rule"), F.coalesce(action, found).alias("verdict"))
