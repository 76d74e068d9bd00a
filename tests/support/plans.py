"""Helpers for inspecting Spark query plans."""

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")``."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_operators(df: DataFrame) -> Counter:
    """Count the occurrences of each operator in the physical plan."""
    return Counter(re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE))
