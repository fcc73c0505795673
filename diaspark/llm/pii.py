"""Personal data: exact formats, and boosted trees that judge looser candidates.

Generators with high recall propose spans that may overlap. Trees are boosted on the format and
context of these candidates, with those that an exact format confirms as the positive ones, so
they recognise what is written in the same way but fails the exact format, such as a card number
with a wrong digit. The score from which candidates are redacted is calibrated on documents the
trees were not grown on. Everything on the data is built-in functions; the trees grow on a
table of counts of equal candidates, which covers all documents and stays small."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "likely")

#: Exact formats. Possessive quantifiers match what greedy ones would here, without recursion or
#: retries; \G lets a match start right where the last one ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Loose formats: groups of digits with any separators, and addresses with a spelled-out sign.
LOOSE_NUMBER = r"[+(]?[0-9](?:[\x20()./-]{0,2}+[0-9]){6,40}+"
LOOSE_EMAIL = r"[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]{1,63}+(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]{1,63}+)++"

SPANS = "array<struct<start:int,end:int,kind:string>>"
FEATURES = ("digits", "separators", "groups", "dots", "plus", "at_sign", "letter_before", "letter_after", "named")


def _matches(pattern: str, guard: str) -> str:
    """SQL for all matches of ``pattern`` in ``_text`` as (start, end, s), in code points."""
    p = "r'" + pattern + "'"
    return (
        f"if({guard}, aggregate(filter(zip_with(regexp_extract_all(_text, {p}, 0), split(_text, {p}, -1), (s, gap) -> named_struct('s', s, 'gap', gap)), m -> m.s is not null),"
        " named_struct('at', 0, 'out', cast(array() as array<struct<start:int,end:int,s:string>>)),"
        " (a, m) -> named_struct('at', a.at + length(m.gap) + length(m.s), 'out', concat(a.out, array(named_struct('start', a.at + length(m.gap), 'end', a.at + length(m.gap) + length(m.s), 's', m.s)))),"
        " a -> a.out), cast(array() as array<struct<start:int,end:int,s:string>>))"
    )


def _luhn(s: str) -> str:
    """SQL for whether the digits of ``s`` pass the Luhn check."""
    return (
        f"aggregate(transform(split(reverse(regexp_replace({s}, '[^0-9]', '')), ''), (d, i) -> if(i % 2 = 0, int(d), if(int(d) > 4, 2 * int(d) - 9, 2 * int(d)))), 0, (a, d) -> a + d) % 10 = 0"
    )


def _digits(s: str) -> str:
    return f"length(regexp_replace({s}, '[^0-9]', ''))"


def exact_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``_text`` (null as empty) and ``_exact``: the spans in exact formats, by
    start and then kind. Formats that fail their check are dropped."""
    part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    found = {
        "email": (_matches(EMAIL, "contains(_text, '@')"), "true"),
        "ip": (_matches(IP, rf"_text rlike r'[0-9]\.[0-9]++\.[0-9]++\.[0-9]'"), rf"x.s rlike r'^{part}(?:\.{part}){{3}}$'"),
        "card": (_matches(CARD, r"_text rlike r'[0-9](?:[\x20-]?[0-9]){13}'"), f"{_digits('x.s')} between 14 and 19 and {_luhn('x.s')}"),
        "phone": (_matches(PHONE, "contains(_text, '+')"), f"{_digits('x.s')} between 10 and 15"),
    }
    out = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    out = out.withColumns({f"_{k}": F.expr(m) for k, (m, _) in found.items()})
    kept = [f"transform(filter(_{k}, x -> {ok}), x -> named_struct('start', x.start, 'rank', {i}, 'end', x.end, 'kind', '{k}'))" for i, (k, (_, ok)) in enumerate(found.items())]
    every = f"transform(sort_array(concat({', '.join(kept)})), x -> named_struct('start', x.start, 'end', x.end, 'kind', x.kind))"
    return out.withColumn("_exact", F.expr(every)).drop(*(f"_{k}" for k in found))


def with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``_candidates``: loosely matched spans with their features and whether an exact span
    overlaps them (``sure``). Features are small whole numbers."""
    out = docs.withColumns({
        "_numbers": F.expr(_matches(LOOSE_NUMBER, r"_text rlike r'[0-9](?:[\x20()./-]{0,2}[0-9]){6}'")),
        "_mails": F.expr(_matches(LOOSE_EMAIL, r"_text rlike r'@|[(\[]at[)\]]'")),
    })
    near = r"(?i)(tel|phone|call|mobile|fax|card|visa|account|iban|ip|mail|contact|ssn)[a-z]*[\x20:.#=-]*$"
    return out.withColumn("_candidates", F.expr(f"""transform(concat(_numbers, _mails), x -> named_struct(
        'start', x.start, 'end', x.end, 'digits', least({_digits('x.s')}, 24), 'separators', least(length(regexp_replace(x.s, '[A-Za-z0-9]', '')), 8),
        'groups', least(size(split(x.s, '[^0-9]+')), 6), 'dots', least(length(regexp_replace(x.s, '[^.]', '')), 4), 'plus', int(startswith(x.s, '+')), 'at_sign', int(contains(x.s, '@')),
        'letter_before', int(x.start > 0 and substring(_text, x.start, 1) rlike '[A-Za-z0-9_]'), 'letter_after', int(substring(_text, x.end + 1, 1) rlike '[A-Za-z0-9_]'),
        'named', int(substring(_text, greatest(x.start - 19, 1), least(x.start, 20)) rlike r'{near}'), 'sure', exists(_exact, e -> e.start < x.end and x.start < e.end)))"""
    )).drop("_numbers", "_mails")


class Leaf(NamedTuple):
    value: float


class Split(NamedTuple):
    """``low`` if the feature is at most ``cut``, else ``high``."""

    feature: str
    cut: int
    low: Leaf | Split
    high: Leaf | Split


class Model(NamedTuple):
    trees: list[Leaf | Split]
    threshold: float


Counts = list[tuple[dict[str, int], int, int]]  # features, sure candidates, other candidates


def _value(tree: Leaf | Split, x: dict[str, int]) -> float:
    while isinstance(tree, Split):
        tree = tree.low if x[tree.feature] <= tree.cut else tree.high
    return tree.value


def boost(counts: Counts, trees: int = 16, depth: int = 3, rate: float = 0.4, least: int = 5) -> list[Leaf | Split]:
    """Trees whose values add up to the log-odds that a candidate is personal data."""
    scores, grown = [0.0] * len(counts), []

    def grow(rows: list[int], deep: int) -> Leaf | Split:
        slope = {i: counts[i][1] - (counts[i][1] + counts[i][2]) * odds[i] for i in rows}
        bend = {i: (counts[i][1] + counts[i][2]) * odds[i] * (1 - odds[i]) for i in rows}
        g, h = sum(slope.values()), sum(bend.values())
        best = (1e-6, None)
        for f in FEATURES if deep else ():
            by: dict[int, list[float]] = {}
            for i in rows:
                s = by.setdefault(counts[i][0][f], [0.0, 0.0, 0])
                s[0], s[1], s[2] = s[0] + slope[i], s[1] + bend[i], s[2] + counts[i][1] + counts[i][2]
            a = b = n = 0
            total = sum(s[2] for s in by.values())
            for cut in sorted(by)[:-1]:
                a, b, n = a + by[cut][0], b + by[cut][1], n + by[cut][2]
                gain = a * a / (b + 1) + (g - a) ** 2 / (h - b + 1) - g * g / (h + 1)
                if n >= least and total - n >= least and gain > best[0]:
                    best = gain, (f, cut)
        if best[1] is None:
            return Leaf(rate * g / (h + 1))
        f, cut = best[1]
        return Split(f, cut, *(grow([i for i in rows if (counts[i][0][f] <= cut) == low], deep - 1) for low in (True, False)))

    for _ in range(trees if counts else 0):
        odds = [1 / (1 + math.exp(-s)) for s in scores]
        grown.append(grow(list(range(len(counts))), depth))
        scores = [s + _value(grown[-1], counts[i][0]) for i, s in enumerate(scores)]
    return grown


def calibrated(trees: list[Leaf | Split], held_out: Counts, precision: float) -> float:
    """The lowest score from which at least ``precision`` of unseen candidates are sure ones."""
    sure = other = 0
    threshold = math.inf
    ranked = sorted(((sum(_value(t, x) for t in trees), a, b) for x, a, b in held_out), reverse=True)
    for k, (score, a, b) in enumerate(ranked):
        sure, other = sure + a, other + b
        if (k + 1 == len(ranked) or ranked[k + 1][0] < score) and sure >= precision * (sure + other):
            threshold = score
    return threshold


def train(candidates: DataFrame, precision: float = 0.9, id_col: str = "doc_id") -> Model:
    """Fit the trees on all candidates of four fifths of the documents, and the threshold on the
    rest. Equal candidates are counted in Spark, so only distinct ones reach the driver."""
    fold = (F.pmod(F.xxhash64(id_col), F.lit(5)) == 0).alias("held_out")
    each = candidates.where(F.size("_candidates") > 0).select(fold, F.explode("_candidates").alias("c")).select("held_out", *(f"c.{f}" for f in FEATURES), "c.sure")
    rows = each.groupBy("held_out", *FEATURES).agg(F.count_if("sure").alias("yes"), F.count_if(~F.col("sure")).alias("no")).collect()
    counts = {held: [({f: r[f] for f in FEATURES}, r.yes, r.no) for r in sorted(rows) if r.held_out == held] for held in (False, True)}
    trees = boost(counts[False])
    return Model(trees, calibrated(trees, counts[True], precision))


def _sql(tree: Leaf | Split) -> str:
    if isinstance(tree, Leaf):
        return f"{tree.value!r}D"
    return f"if(x.{tree.feature} <= {tree.cut}, {_sql(tree.low)}, {_sql(tree.high)})"


def find_personal_data(docs: DataFrame, model: Model | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``: ``start``, ``end`` (exclusive, in code points) and ``kind`` of all
    personal data, by start and then kind as in :data:`KINDS`. Kinds in exact formats may overlap
    each other; ``likely`` spans, which the trees add, overlap nothing.

    Without a ``model`` one is trained on ``docs``. A null or empty text has no spans; repeated
    rows are each returned; a column named ``spans`` is replaced."""
    found = with_candidates(exact_spans(docs, text_col))
    model = model or train(found, id_col=id_col)
    out = found
    if model.trees and model.threshold < math.inf:
        score = " + ".join(map(_sql, model.trees))
        out = out.withColumn("_scored", F.expr(f"filter(transform(filter(_candidates, x -> not x.sure), x -> named_struct('start', x.start, 'end', x.end, 'score', {score})), x -> x.score >= {model.threshold!r}D)"))
        beaten = "exists(_scored, y -> y.start < x.end and x.start < y.end and (y.score > x.score or y.score = x.score and (y.start < x.start or y.start = x.start and y.end > x.end)))"
        out = out.withColumn("_likely", F.expr(f"transform(filter(_scored, x -> not {beaten}), x -> named_struct('start', x.start, 'end', x.end, 'kind', 'likely'))"))
        ranked = "transform(_exact, (x, i) -> struct(x.start, i as rank, x.end, x.kind)), transform(_likely, x -> struct(x.start, -1 as rank, x.end, x.kind))"
        merged = f"transform(sort_array(concat({ranked})), x -> named_struct('start', x.start, 'end', x.end, 'kind', x.kind))"
        out = out.withColumn("spans", F.expr(f"if(size(_likely) = 0, _exact, {merged})").cast(SPANS))
    else:
        out = out.withColumn("spans", F.col("_exact").cast(SPANS))
    return out.drop("_text", "_exact", "_candidates", "_scored", "_likely")


def redacted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs``, as :func:`find_personal_data` returns them, with every span of the text replaced by
    its kind in brackets; overlapping spans become one, named by the first. Null stays null."""
    steps = (
        f"aggregate(spans, named_struct('at', 0, 'out', ''), (a, s) -> named_struct('at', greatest(a.at, s.end), 'out',"
        f" if(s.start < a.at, a.out, concat(a.out, substring(`{text_col}`, a.at + 1, s.start - a.at), '[', upper(s.kind), ']'))), a -> concat(a.out, substring(`{text_col}`, a.at + 1)))"
    )
    return docs.withColumn(text_col, F.when(F.size("spans") > 0, F.expr(steps)).otherwise(F.col(text_col)))
