"""Training examples for filling in the middle: text with its middle moved to the end.

A text is cut into units, and two cuts drawn from a hash of its id split them into
prefix, middle and suffix. Markers tell the parts apart, either in the order prefix,
suffix, middle (psm) or suffix, prefix, middle (spm). A share of the texts stays plain.

Each batch goes through one pipeline of pyarrow functions: texts become lists of
units, the lists are flattened beside the place of their text, a unit's ordinal in its text
gives it a role, units are filtered by role, and the lists are rebuilt and joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.llm.tables import ship_package, without
from keyfold.llm.words import slices, text_bytes

#: Text that is cut up at once; each character takes some 60 bytes meanwhile.
PIECE_BYTES = 1 << 20
_ADDED = "n_units bigint, form string, prefix_units bigint, middle_units bigint, output string"


@dataclass(frozen=True)
class Layout:
    """Markers before prefix, suffix and middle, and how many of 100 texts are rearranged, and of those begin with the suffix."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    rearranged: int = 90
    suffix_first: int = 20

    def __post_init__(self) -> None:
        marks = self.markers
        if not all(marks) or any(a is not b and b.startswith(a) or a[0] in b[1:] for a in marks for b in marks):
            raise ValueError("markers must not begin alike, nor have a marker's first character further on")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def _character_starts(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _word_starts(data: np.ndarray) -> np.ndarray:
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return ~space & np.append(True, space[:-1])


def _line_starts(data: np.ndarray) -> np.ndarray:
    return np.append(True, data[:-1] == 0x0A)


#: Where units begin, given a column's UTF-8 bytes. A text's first unit begins with the text; words keep the white space after them.
UNITS = {"character": _character_starts, "word": _word_starts, "line": _line_starts}


def split_units(texts: pa.Array, unit: str) -> pa.ListArray:
    """Each text as the list of its units; they share the texts' bytes."""
    data, ends = text_bytes(texts)
    begins = UNITS[unit](data) if len(data) else np.zeros(0, bool)
    begins[ends[:-1][np.diff(ends) > 0]] = True
    starts = np.flatnonzero(begins)
    units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, ends), pa.int32()), units)


def _remainder(value: pa.Array, divisor: pa.Array) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, divisor), divisor))


def rearrange(texts: pa.Array, draws: list[pa.Array], unit: str, layout: Layout) -> list[pa.Array]:
    """The columns of _ADDED for texts without NULL; `draws` are four columns of random integers."""
    units = split_units(texts, unit)
    total = pc.cast(pc.list_value_length(units), pa.int64())
    cuts = [_remainder(draw, pc.add(total, 1)) for draw in draws[:2]]
    first, second = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)

    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), pc.take(pc.cast(units.offsets, pa.int64()), parent))
    before, after = pc.less(ordinal, pc.take(first, parent)), pc.greater_equal(ordinal, pc.take(second, parent))

    def joined(role: pa.Array, count: pa.Array) -> pa.Array:
        offsets = pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(flat, role)), "")

    prefix, suffix = joined(before, first), joined(after, pc.subtract(total, second))
    middle = joined(pc.invert(pc.or_(before, after)), pc.subtract(second, first))
    psm = pc.binary_join_element_wise(layout.prefix, prefix, layout.suffix, suffix, layout.middle, middle, "")
    spm = pc.binary_join_element_wise(layout.suffix, suffix, layout.prefix, prefix, layout.middle, middle, "")

    plain = pc.or_(pc.equal(total, 0), pc.greater_equal(_remainder(draws[2], pa.scalar(100)), layout.rearranged))
    for marker in layout.markers:
        plain = pc.or_(plain, pc.match_substring(texts, marker))
    turned = pc.less(_remainder(draws[3], pa.scalar(100)), layout.suffix_first)
    form = pc.if_else(plain, "plain", pc.if_else(turned, "spm", "psm"))
    none = pa.scalar(None, pa.int64())
    return [total, form, pc.if_else(plain, none, first), pc.if_else(plain, none, pc.subtract(second, first)),
            pc.if_else(plain, texts, pc.if_else(turned, spm, psm))]


def _rearrange_batch(batch: pa.RecordBatch, unit: str, layout: Layout) -> Iterator[pa.RecordBatch]:
    kept = [n for n in batch.schema.names if n not in {"_text", "_draws"}]
    for a, b in slices(batch.column("_text"), PIECE_BYTES):
        rows = batch.slice(a, b - a)
        draws = [pc.list_element(rows.column("_draws"), i) for i in range(4)]
        made = rearrange(pc.fill_null(rows.column("_text"), ""), draws, unit, layout)
        yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in kept), *made], names=[
            *kept, "n_units", "form", "prefix_units", "middle_units", "output"])


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", unit: str = "character",
                   seed: int = 1, layout: Layout = Layout()) -> DataFrame:
    """Rearrange whole texts for training to fill in the middle; `unit` is character, word or line.

    The text column gives way to n_units, form (plain, psm or spm), prefix_units and middle_units
    (NULL if plain) and output. All other columns stay, but for those of these names.
    Texts without characters (NULL too) and texts that contain a marker stay plain. Draws depend on seed and id alone: rows with
    equal ids are cut by the same draws, and a NULL id counts as empty text.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}")
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)])
    added = T._parse_datatype_string(_ADDED)
    own = docs.withColumns({"_draws": draws, "_text": F.col(text_column).cast("string")})
    own = without(own, {text_column, *added.names})
    schema = T.StructType([*(f for f in own.schema if f.name not in {"_text", "_draws"}), *added])
    return own.mapInArrow(lambda batches: (out for b in batches for out in _rearrange_batch(b, unit, layout)), schema)


def restored(output: Column | str = "output", form: Column | str = "form", layout: Layout = Layout()) -> Column:
    """The original text, from a rearranged one and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(re.escape(m) for m in layout.markers))  # what is before the first marker is empty
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
