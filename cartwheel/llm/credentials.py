"""Find credentials in texts: known forms, and strings that are new to everything around them.

A long string near a word such as "key" may be an identifier or a secret.  It
is compressed together with its surroundings by a zstandard compressor that is
primed with common identifiers.  An identifier costs few more bytes than its
surroundings alone; a random secret costs nearly its full length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import ship_package
from cartwheel.sources.tables import table_path

#: Kinds in the order that breaks ties between spans of equal start.
KINDS = ("assign", "access", "hex", "novel")

_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")


def _any_case(word: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)


_ASSIGN = re.compile(
    f"({'|'.join(map(_any_case, ('password', 'passwd', 'secret', 'token')))}|{_any_case('api')}_?{_any_case('key')})"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
#: Every access key and hexadecimal run that is long enough lies within one of these.
_LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: A string without digits and of one case is taken for a word.
_MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
_SENSITIVE = re.compile(
    "|".join(map(_any_case, ("passw", "secret", "token", "key", "auth", "bearer", "credential", "private", "signature", "pwd", "session", "cookie")))
)
#: Names and forms that code and configuration are full of.
_IDENTIFIERS = b"""
access_token refresh_token client_id client_secret api_key private_key public_key session_id user_id request_id
authorization: bearer content-type: application/json application/x-www-form-urlencoded BEGIN RSA PRIVATE KEY
getElementById addEventListener toString valueOf hashCode equals constructor prototype undefined function return
configuration environment development production localhost example placeholder changeme your_api_key_here
org.apache.spark.sql.functions java.util.concurrent com.google.common public static void main string integer boolean
AbstractFactory Repository Controller ServiceImpl Exception RuntimeException IllegalArgumentException NullPointerException
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 00000000-0000-0000-0000-000000000000
select from where group by order by insert into values update set delete create table primary key foreign key index
"""


class Novelty:
    """Measures the compressed bytes that a string adds to the text around it."""

    def __init__(self):
        dictionary = zstandard.ZstdCompressionDict(_IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compress = zstandard.ZstdCompressor(level=9, dict_data=dictionary, write_content_size=False).compress

    def added_share(self, text: str, start: int, end: int, around: int = 160) -> float:
        """Bytes added by text[start:end] to its surroundings, as a share of its length."""
        context = (text[max(0, start - around) : start] + text[end : end + around]).encode()
        return (len(self._compress(context + text[start:end].encode())) - len(self._compress(context))) / (end - start)


def spans_of(text: str | None, novelty: Novelty, threshold: float = 0.7) -> list[tuple[int, int, int]]:
    """Start, kind and exclusive end of every span, in order; kinds are positions in ``KINDS``."""
    text, assigned, at = text or "", [], 0
    low = text.lower()
    if any(name in low for name in _NAMES):
        assigned = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found = assigned.copy()
    for long in _LONG.finditer(text):
        a, b = long.span()
        while at < len(assigned) and assigned[at][2] <= a:
            at += 1
        known = at < len(assigned) and assigned[at][0] < b
        own = [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text, a, b) if m.end() - m.start() >= 20]
        own += [(m.start(), 2, m.end()) for m in _HEX.finditer(text, a, b) if m.end() - m.start() >= 24]
        if not own and not known and _MIXED.search(text, a, b) and _SENSITIVE.search(text, max(0, a - 40), a):
            if novelty.added_share(text, a, b) >= threshold:
                own = [(a, 3, b)]
        found += own
    return sorted(found)


def find_credentials(docs: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Scan every whole text for credentials: doc_id, and spans as an array of kind, start and end.

    ``assign`` is a value given to a name such as password or api_key,
    ``access`` an AKIA access key, ``hex`` a hexadecimal string of 24 digits or
    more, and ``novel`` another string of 16 characters or more, with digits or mixed
    case, that follows a sensitive word and adds at least ``threshold`` compressed bytes per
    character to its surroundings.  Positions count characters; the end is
    exclusive.  A null or empty text has no spans.  Each row of ``docs`` gives
    a row; its columns other than doc_id and text are not used.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        novelty = Novelty()
        for texts in batches:
            yield pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans_of(t, novelty, threshold)] for t in texts], dtype=object)

    find = F.pandas_udf(scan, "array<struct<kind:string,start:bigint,end:bigint>>")
    return docs.select("doc_id", find(F.col("text").cast("string")).alias("spans"))


def documents_with_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents; one row per document with counts of the known forms and every span."""
    found = find_credentials(spark.read.parquet(table_path(data_dir, "documents")))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
