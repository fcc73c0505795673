"""Quality rules: text statistics, and decision lists learned from labelled documents.

:func:`text_statistics` computes the statistics with built-in functions. :func:`learn_rules`
covers the bad documents one rule at a time: it grows a conjunction of thresholds that gains
most information, prunes it on documents it was not grown on, and keeps it if it is precise
enough there. The list becomes an ordered ``CASE`` expression that any reader can check."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Statistics that rules may use. All are ratios or means, so that they don't follow the length.
FEATURES = ("symbol_share", "dup_line_share", "repeat_share", "mean_word", "upper_share", "mark_share", "unique_share")


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier one), ``n_repeat_words`` (words inside 3-word
    windows that the text has twice or more) and the ratios in :data:`FEATURES`.

    Words are runs of characters other than ASCII white space. A null text counts as empty and
    has only zeros. Columns of the same names are replaced."""
    blank = "\t\n\u000b\f\r"
    text = F.coalesce(F.col(text_col), F.lit(""))
    out = docs.withColumns({
        "_words": F.array_remove(F.split(F.translate(text, blank, " " * len(blank)), " "), ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
        "_upper": F.regexp_count(text, F.lit("[A-Z]")), "_marks": F.regexp_count(text, F.lit("[!?]")),
    })
    out = out.withColumns({
        "n_words": F.size("_words").cast("bigint"), "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"), "_distinct": F.size(F.array_distinct("_words")),
        "_windows": F.expr("if(size(_words) < 3, array(), transform(sequence(0, size(_words) - 3), i -> xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2))))"),
    })
    # only texts that repeat a window need its places: windows sorted by value lie beside their equals
    out = out.withColumn("_sorted", F.expr("if(size(array_distinct(_windows)) = size(_windows), array(), sort_array(transform(_windows, (h, i) -> struct(h, i))))"))
    out = out.withColumn("_places", F.expr(
        "sort_array(filter(transform(_sorted, (w, k) -> if(w.h <=> get(_sorted, k - 1).h or w.h <=> get(_sorted, k + 1).h, w.i, null)), i -> i is not null))"
    ))
    out = out.withColumn("n_repeat_words", F.expr("aggregate(transform(_places, (i, k) -> least(3, coalesce(get(_places, k + 1) - i, 3))), 0L, (a, n) -> a + n)"))
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    out = out.withColumns({
        "symbol_share": F.col("n_symbols") / chars, "dup_line_share": F.col("n_dup_lines") / F.greatest(F.size("_lines"), F.lit(1)), "repeat_share": F.col("n_repeat_words") / words,
        "mean_word": F.col("word_chars") / words, "upper_share": F.col("_upper") / chars, "mark_share": F.col("_marks") / words, "unique_share": F.col("_distinct") / words,
    })
    return out.drop("_words", "_lines", "_upper", "_marks", "_distinct", "_windows", "_sorted", "_places")


class Test(NamedTuple):
    """A threshold on one statistic."""

    feature: str
    above: bool
    value: float

    def holds(self, row: Row) -> bool:
        return row[self.feature] > self.value if self.above else row[self.feature] <= self.value


Rule = tuple[Test, ...]


def learn_rules(rows: list[Row], features: tuple[str, ...] = FEATURES, least_precision: float = 0.9, least_found: int = 3, most_tests: int = 3) -> list[Rule]:
    """Rules that reject, in order, from rows with the features and ``bad``.

    Two thirds of the rows grow rules and one third prunes and judges them; a rule needs
    ``least_precision`` on all rows still uncovered and must find ``least_found`` bad ones."""
    rows = [r for r in rows if r["bad"] is not None]
    grow, prune = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    cuts = {f: sorted({v[len(v) * k // 64] for k in range(64)}) if (v := sorted(r[f] for r in grow)) else [] for f in features}
    rules: list[Rule] = []

    def precision(rule: Rule, among: list[Row]) -> tuple[float, int]:
        hit = [r["bad"] for r in among if all(t.holds(r) for t in rule)]
        return (sum(hit) + 1) / (len(hit) + 2), sum(hit)

    while any(r["bad"] for r in grow):
        rule: Rule = ()
        covered = grow
        while len(rule) < most_tests and not all(r["bad"] for r in covered):
            bad = sum(r["bad"] for r in covered)
            before, best = math.log2(bad / len(covered)), (0.0, None)
            for f in features:
                for above in (True, False):
                    ordered = sorted(((r[f], r["bad"]) for r in covered), reverse=above)
                    at = hits = 0
                    for cut in reversed(cuts[f]) if above else cuts[f]:
                        while at < len(ordered) and (ordered[at][0] > cut if above else ordered[at][0] <= cut):
                            hits += ordered[at][1]
                            at += 1
                        if hits and (gain := hits * (math.log2(hits / at) - before)) > best[0] + 1e-9:
                            best = gain, Test(f, above, cut)
            if best[1] is None:
                break
            rule += (best[1],)
            covered = [r for r in covered if best[1].holds(r)]
        while len(rule) > 1 and precision(rule[:-1], prune)[0] >= precision(rule, prune)[0]:
            rule = rule[:-1]
        share, hits = precision(rule, grow + prune)
        if not rule or hits < least_found or share < least_precision:
            break
        rules.append(rule)
        grow, prune = ([r for r in part if not all(t.holds(r) for t in rule)] for part in (grow, prune))
    return rules


def failed_rule(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that a document with statistics fails, else null."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        fits = F.lit(True)
        for t in rule:
            fits = fits & (F.col(t.feature) > t.value if t.above else F.col(t.feature) <= t.value)
        out = F.when(fits, F.lit(i)).otherwise(out)
    return out


def labelled_statistics(docs: DataFrame, labels: DataFrame, rows: int = 6000, id_col: str = "doc_id") -> list[Row]:
    """The features of at most ``rows`` labelled documents, chosen by a hash of their id, and
    ``bad``: whether their label ``quality`` is 0. Documents without a label are left out."""
    sample = labels.where("quality is not null").select(F.col(id_col), (F.col("quality") == 0).alias("bad")).orderBy(F.xxhash64(id_col), id_col).limit(rows)
    own = docs.select(id_col, "text").join(F.broadcast(sample), id_col)
    # sorted here: a distributed sort would compute the statistics a second time to find its ranges
    return sorted(text_statistics(own).select(F.xxhash64(id_col).alias("place"), *FEATURES, "bad").collect())


def judged(docs: DataFrame, rules: list[Rule], least_words: int = 50) -> DataFrame:
    """``docs`` with their statistics, ``base_failed`` (under ``least_words`` words, or over half
    of them repeated), ``failed_rule`` and ``kept`` (neither failed)."""
    out = text_statistics(docs)
    out = out.withColumn("base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).withColumn("failed_rule", failed_rule(rules))
    # the optimizer moves a filter on kept below what it is made of, and would then compute the
    # statistics once for every use; it leaves a filter on a value that depends on the row's place
    here = F.monotonically_increasing_id() >= 0
    return out.withColumn("kept", here & ~F.col("base_failed") & F.col("failed_rule").isNull())
