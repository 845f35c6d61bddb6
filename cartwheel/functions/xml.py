"""Tolerant extraction of link targets from XML article bodies.

Spark's ``xpath`` fails the whole job on one malformed document, and article
dumps contain truncated and broken bodies, so targets are parsed by a
vectorized pandas UDF: one Arrow batch per call, one small parse per body,
with a malformed body giving no links instead of an error.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def link_targets(body: str | None) -> list[str]:
    """Text of every ``target`` element inside a ``link`` element, in document order.

    A null body, the text ``\\N`` or a body that is not well-formed XML has no links.
    """
    if body is None or body == "\\N":
        return []
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return []
    found: list[str] = []
    ahead = [(root, False)]
    while ahead:
        elem, inside_link = ahead.pop()
        if inside_link and elem.tag == "target":
            found.append("".join(elem.itertext()))
        inside = inside_link or elem.tag == "link"
        ahead.extend((child, inside) for child in reversed(elem))
    return found


@F.pandas_udf(T.ArrayType(T.StringType()))
def _targets_udf(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda b: link_targets(None if pd.isna(b) else b))


def extract_targets(body: Column) -> Column:
    """Array of link targets of an XML body column (empty, never null)."""
    from pyspark.sql import SparkSession

    from cartwheel.session import ship_package

    ship_package(SparkSession.getActiveSession())
    return _targets_udf(body)
