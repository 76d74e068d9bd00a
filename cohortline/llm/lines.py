"""Line hashing and reversible line removal."""

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.llm.arrays import iter_values
from cohortline.llm.corpus import to_utf8_bytes
from cohortline.llm.tasks import call_on_batches

KEY_BYTES = 16

_DROPPED_LINES_TYPE = pa.list_(pa.struct({"number": pa.int32(), "line": pa.binary()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {"n_lines": pa.int64(), "text": pa.binary(), "dropped": _DROPPED_LINES_TYPE}
)


def iter_line_keys(text: bytes, min_length: int) -> Iterator[tuple[int, bytes]]:
    """Yield the number and key of each line with at least ``min_length`` code points once stripped.

    Keys ignore leading and trailing ASCII whitespace and ASCII case. The key is a cryptographic
    digest, so lines that differ in any other way do not collide.
    """
    for line_number, line in enumerate(text.lower().split(b"\n")):
        line = line.strip()
        if (
            len(line) >= 4 * min_length
            or len(line.decode(errors="replace")) >= min_length
        ):
            yield line_number, blake2b(line, digest_size=KEY_BYTES).digest()


def remove_lines(text: Column | str, line_numbers: Column | str) -> Column:
    """Remove lines by number, returning a struct of ``n_lines``, ``text`` and ``dropped`` lines.

    A null text counts as one empty line. If ``line_numbers`` is null, nothing is removed.
    """

    def remove_from_text(content: bytes, numbers: list[int] | None) -> tuple:
        lines = content.split(b"\n")
        to_drop = set(numbers or ())
        cleaned = b"\n".join(
            line for number, line in enumerate(lines) if number not in to_drop
        )
        return (
            len(lines),
            cleaned,
            [(number, lines[number]) for number in sorted(to_drop)],
        )

    def remove_from_batch(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, iter_values(texts), iter_values(numbers)),
            _REMOVAL_RESULT_TYPE,
        )

    schema_template = "struct<n_lines: long, text: {0}, dropped: array<struct<number: int, line: {0}>>>"
    result = call_on_batches(
        remove_from_batch,
        schema_template.format("binary"),
        to_utf8_bytes(text),
        line_numbers,
    )
    return result.cast(schema_template.format("string"))


def restore_lines(cleaned: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Reinsert dropped lines, returning ``doc_id``, any ``extra_columns`` and the full ``text``."""

    def restore_text(
        n_lines: int, content: bytes, numbers: list[int], lines: list[bytes]
    ) -> bytes:
        retained = iter(content.split(b"\n"))
        dropped = dict(zip(numbers, lines))
        return b"\n".join(
            dropped[i] if i in dropped else next(retained) for i in range(n_lines)
        )

    def restore_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(map(restore_text, *map(iter_values, columns)), pa.binary())

    dropped = F.col("dropped.number"), F.col("dropped.line").cast("array<binary>")
    restored = call_on_batches(
        restore_batch, "binary", F.col("n_lines"), to_utf8_bytes("text"), *dropped
    )
    return cleaned.select(
        "doc_id", *extra_columns, restored.cast("string").alias("text")
    )
