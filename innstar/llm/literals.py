"""Small lookup tables embedded in the query plan as literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence[int]) -> Column:
    """Build a constant array from a single JSON string, since one literal per element is slow."""
    return from_json(lit(json.dumps(values)), "array<long>")
