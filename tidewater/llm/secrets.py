"""Credentials in texts: assigned secrets, access identifiers, long hex keys, and the parts that go with them.

Some parts look like nothing much on their own: a bare 40-character key or a service address.  They are
reported only where the parts that complete a credential stand within the same stretch of text.

Everything is built from SQL functions.  Spans are found inside the scan of the documents; only the spans of texts
with an access identifier are shuffled, for an interval join that links the parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import keyed_texts, read, stored

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
BARE_KEY = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"""https?://[^\s"'<>]+"""
KINDS = ["assign", "access", "hex", "key", "endpoint"]
_SPAN = "array<struct<start:int,kind:int,end:int>>"
#: Matches whose places are gathered together: appending to an array copies it, so arrays stay short.
RUN = 256


def _places(found: str, pattern: str, kind: str, wanted: Column | None = None) -> Column:
    """Spans of the matches in column ``found``: text between matches has the lengths that a split gives."""
    gaps = F.split("text", F.lit(pattern), -1)
    parts = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size")))
    none = F.array().cast(_SPAN)
    # A lambda computes what it takes from outside anew for every element, unless that is an element itself.
    count = F.sequence(F.lit(0), F.floor((F.size(found) - 1) / RUN).cast("int"))
    runs = F.flatten(F.transform(F.array(parts), lambda every: F.transform(count, lambda k: F.slice(every, k * RUN + 1, RUN))))

    def add(state: Column, part: Column) -> Column:
        begin, end = state["at"] + part["gap"], state["at"] + part["gap"] + part["size"]
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def add_run(done: Column, run: Column) -> Column:
        at = F.coalesce(F.get(done, F.size(done) - 1)["at"], F.lit(0))
        return F.array_append(done, F.aggregate(run, F.struct(at.alias("at"), none.alias("spans")), add))

    done = F.aggregate(runs, F.array().cast(f"array<struct<at:int,spans:{_SPAN}>>"), add_run)
    spans = F.flatten(F.transform(done, lambda run: run["spans"]))
    if wanted is not None:
        judged = F.zip_with(spans, wanted, lambda s, w: F.struct(s.alias("span"), w.alias("wanted")))
        spans = F.transform(F.filter(judged, lambda j: j["wanted"]), lambda j: j["span"])
    return F.when(F.size(found) > 0, spans).otherwise(none)


def _near(parts: DataFrame, others: DataFrame, scope: int) -> DataFrame:
    """The ``row, span`` of ``parts`` that have one of ``others`` in their row at most ``scope`` characters away.

    Texts are cut into stretches of ``scope`` characters.  Spans meet where they or the ``scope`` characters after
    them share a stretch, so the pairs compared grow with the text, not with the square of its spans.
    """
    width = max(scope, 1)
    stretches = F.explode(F.expr(f"sequence(span.start div {width}, (span.end + {scope}) div {width})")).alias("stretch")
    met = F.expr(
        f"p.row = o.row and p.stretch = o.stretch and o.span.start <= p.span.end + {scope} and p.span.start <= o.span.end + {scope}"
    )
    one, two = (df.select("row", "span", stretches) for df in (parts, others))
    return one.alias("p").join(two.alias("o"), met, "left_semi").select("row", "span").distinct()


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Credential spans of every text, in code points with exclusive ends.

    ``assign``: a word such as password or token, a colon or equals sign, and a value of 8 characters or more.
    ``access``: an access identifier of 16 characters or more.  ``hex``: 32 or more hex digits.
    ``key``: a bare 40-character key with an access identifier at most ``scope`` characters away.
    ``endpoint``: a web address with both an access identifier and a secret that near.

    Returns ``doc_id``, and ``base`` and ``spans`` (arrays of start, kind, end in order; kinds count from 0 in
    the order above; ``base`` has the first three).  Null and empty texts have none; repeated rows each get theirs.
    """
    found = keyed_texts(docs).select(
        "doc_id",
        "text",
        F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(0)).alias("assign"),
        F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)).alias("access"),
        F.regexp_extract_all("text", F.lit(HEX), F.lit(0)).alias("hex"),
    )
    # Values in order of the matches; a short value drops its match but has used up its text.
    values = F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2))
    found = found.withColumn("long_enough", F.when(F.size("assign") > 0, F.transform(values, lambda v: F.length(v) >= 8)))
    identified = F.size("access") > 0
    found = found.withColumns(
        {
            "key": F.when(identified, F.regexp_extract_all("text", F.lit(BARE_KEY), F.lit(0))).otherwise(F.array().cast("array<string>")),
            "endpoint": F.when(identified, F.regexp_extract_all("text", F.lit(ENDPOINT), F.lit(0))).otherwise(F.array().cast("array<string>")),
        }
    )
    spans = found.select(
        "doc_id",
        _places("assign", ASSIGN, "assign", F.col("long_enough")).alias("assign"),
        _places("access", ACCESS, "access").alias("access"),
        _places("hex", HEX, "hex").alias("hex"),
        _places("key", BARE_KEY, "key").alias("key"),
        _places("endpoint", ENDPOINT, "endpoint").alias("endpoint"),
    )
    spans = stored(spans.withColumn("row", F.monotonically_increasing_id()), "credential-spans")
    identified = spans.where(F.size("access") > 0)
    assign, access, key, endpoint = (identified.select("row", F.explode(c).alias("span")) for c in ("assign", "access", "key", "endpoint"))
    key = _near(key, access, scope)
    endpoint = _near(_near(endpoint, access, scope), assign.unionByName(key), scope)
    linked = key.unionByName(endpoint).groupBy("row").agg(F.collect_list("span").alias("linked"))
    base = F.concat("assign", "access", "hex")
    every = F.concat(base, F.coalesce("linked", F.array().cast(_SPAN)))
    return spans.join(linked, "row", "left").select("doc_id", F.sort_array(base).alias("base"), F.sort_array(every).alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of secrets of each kind, the digest of their places, and all spans as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
