"""Add columns computed from a text column, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

# Bytes of text turned into Python strings at a time.  A longer text is a part alone.
PART_BYTES = 8 << 20

# ASCII letters in lower case, digits and all characters beyond ASCII make words.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in lower case, without punctuation; none for null."""
    return (text or "").encode().translate(_WORDS).split()


def column(name: str):
    """A column by its exact name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(columns: Iterable[str], taken: Iterable[str]) -> list[str]:
    """The columns whose names do not clash with ``taken`` (letter case ignored)."""
    names = {name.lower() for name in taken}
    return [name for name in columns if name.lower() not in names]


def parts(batch: pa.RecordBatch, texts: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of at most PART_BYTES of column ``texts`` each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(texts)), 0).to_pylist()
    first = held = 0
    for row, size in enumerate(sizes):
        if held and held + size > PART_BYTES:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += size
    if first < len(sizes):
        yield batch.slice(first)


def map_texts(df: DataFrame, text: str, compute: Callable[[list], Sequence],
              results: dict[str, pa.DataType], keep: Sequence[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``df`` (all by default) and one column per result.

    ``compute`` gets a list of texts (None for NULL) and returns, for each result in
    order, a list with one value per text.  A kept column that shares a result's name
    gives way to the result.
    """
    kept = without(df.columns if keep is None else keep, results)
    fields = [df.schema[name] for name in kept]
    fields += [StructField(name, from_arrow_type(kind)) for name, kind in results.items()]
    names = [field.name for field in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, len(kept)):
                values = compute(part.column(len(kept)).to_pylist())
                new = [pa.array(v, kind) for v, kind in zip(values, results.values())]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], names)

    spare = max([*kept, text], key=len) + "_"  # longer than every other name
    source = df.select(*map(column, kept), column(text).cast("string").alias(spare))
    return source.mapInArrow(run, StructType(fields))
