"""Text helpers that run in Python workers (Arrow batches, one call per batch)."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from surgeline.config import ship_with_tasks

ship_with_tasks(sys.modules[__name__])


def fold_text(text: str | None) -> str | None:
    """Trim white space, lower-case, then NFC-normalise."""
    return None if text is None else unicodedata.normalize("NFC", text.strip().lower())


@F.pandas_udf(StringType())
def fold_user_id(ids: pd.Series) -> pd.Series:
    """The lookalike key of a user id: ``fold_text`` over a batch of ids."""
    return ids.map(fold_text)
