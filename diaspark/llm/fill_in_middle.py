"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, and the middle moves to the end. Each
batch goes through Arrow's own operations: texts become lists of units, the lists are flattened
with the index of their text, each unit gets its ordinal and by it a role, the units of a role are
taken out and made into lists again, and the lists are joined with the markers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diaspark.llm.words import blocks


class Markers(NamedTuple):
    """Strings that announce the parts of a text. None may begin with another's end."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def units(texts: pa.Array) -> pa.LargeListArray:
    """Each text as the list of its code points, over the same bytes."""
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2] or pa.py_buffer(b"")
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    starts = np.flatnonzero((raw & 0xC0) != 0x80) + bounds[0]
    points = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, bounds[-1])), data)
    return pa.LargeListArray.from_arrays(np.searchsorted(starts, bounds), points)


def parts(texts: pa.Array, draws: np.ndarray) -> tuple[np.ndarray, list[pa.Array], np.ndarray]:
    """The units of each text, its prefix, middle and suffix, and the units of these."""
    lists = units(texts)
    n = pc.list_value_length(lists).to_numpy()
    cuts = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    flat, parent = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    ordinal = np.arange(len(flat)) - (np.cumsum(n) - n)[parent]
    role = (ordinal >= cuts[parent, 0]).astype(np.int8) + (ordinal >= cuts[parent, 1])
    out, sizes = [], np.zeros((len(texts), 3), np.int64)
    for k in range(3):
        own = role == k
        sizes[:, k] = np.bincount(parent[own], minlength=len(texts))
        pieces = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes[:, k])), flat.filter(pa.array(own)))
        out.append(pc.binary_join(pieces, pa.scalar("", pa.large_string())))
    return n, out, sizes


def rearrange(docs: DataFrame, seed: str = "1", plain_percent: int = 10, suffix_first_percent: int = 20, markers: Markers = Markers(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n, form, prefix_chars, middle_chars, output)`` for each row.

    The form is ``psm`` (prefix, suffix, middle), for ``suffix_first_percent`` of the others
    ``spm`` (suffix, prefix, middle), and ``plain`` for ``plain_percent`` of all texts and for
    those that are empty, null or hold a marker; a plain text stays as it is, and its sizes are
    null. Cuts and forms follow from the digest of ``seed`` and id, so a rerun gives the same rows,
    copies under different ids are cut differently, and rows with one id use the same draws. A null
    id draws as the empty text. Other columns are ignored."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            texts = batch.column(1).cast(pa.large_string())
            drawn = np.stack([batch.column(2 + k).to_numpy() for k in range(4)], axis=1)
            n, (prefix, middle, suffix), sizes = parts(texts, drawn)
            marked = np.any([pc.match_substring(texts, m).to_numpy(zero_copy_only=False) for m in markers], axis=0)
            plain = (n == 0) | marked | (drawn[:, 2] % 100 >= 100 - plain_percent)
            spm = drawn[:, 3] % 100 < suffix_first_percent
            form = np.where(plain, 0, np.where(spm, 1, 2))
            p, s, m = (pa.scalar(x, pa.large_string()) for x in markers)
            join = lambda *pieces: pc.binary_join_element_wise(*pieces, pa.scalar("", pa.large_string()))
            output = pc.choose(pa.array(form), texts, join(s, suffix, p, prefix, m, middle), join(p, prefix, s, suffix, m, middle))
            columns = [batch.column(0), pa.array(n), pa.array(["plain", "spm", "psm"]).take(pa.array(form)), pa.array(sizes[:, 0], mask=plain), pa.array(sizes[:, 1], mask=plain), output.cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), *(d.alias(f"draw{k}") for k, d in enumerate(draws)))
    schema = f"id {dict(docs.dtypes)[id_col]}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that ``output`` was made from."""
    part = F.split(output, "|".join(map(re.escape, markers)), 4)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)
