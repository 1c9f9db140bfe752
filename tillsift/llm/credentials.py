"""Secret scanning with multipart credential linking.

Strong patterns are reported wherever they match.  Weak parts, such as a login
name, an opaque token or an endpoint, are reported only when a complementary
part of a credential stands near them in the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.llm.shared import stored

# Strong kinds in report order: pattern, and the least length of a match or of its value.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG = {"assign": (ASSIGN, 2, 6), "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]{24,}", 0, 24)}
# Weak kinds: a login name, a 40-character key, and a service address.
WEAK = {
    "login": r"""(?i:user(?:name)?|login|client_id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+/_.-]{3,}""",
    "opaque": r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
    "endpoint": r"""[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]{4,}""",
}
ROLES = {"assign": "secret", "hex": "secret", "opaque": "secret", "access": "identifier", "login": "identifier", "endpoint": "endpoint"}
SCOPE = 300


def spans(text: Column, pattern: str, kind: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """Places of a pattern's matches as (start, rank, end, kind), in code points, end exclusive.

    The pieces between matches and the matches themselves add up to the text,
    which gives each match's place.  Matches whose ``group`` is shorter than
    ``least`` are dropped after matching, so they still use up their text.
    """
    # Each match and the piece before it: lengths first, then running ends.
    whole, value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), whole.alias("whole"), value.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["before"])
        end = begin + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda state: state["found"])).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """All credential spans of every text: ``doc_id``, ``strong`` and ``linked``.

    Both columns are arrays of (start, rank, end, kind), sorted by place.
    ``strong`` holds assignments, access key ids and long hex strings.
    ``linked`` holds weak parts that lie within ``scope`` characters of a part
    with another role (identifier, secret or endpoint), where one of the two
    is a secret; weak parts inside a strong span are not reported again.  A
    null text counts as empty; a text without secrets has empty arrays.
    """
    text = F.coalesce("text", F.lit(""))
    strong = F.concat(*[spans(F.col("text"), p, kind, i, group, least) for i, (kind, (p, group, least)) in enumerate(STRONG.items())])
    weak = F.concat(*[spans(F.col("text"), p, kind, i + len(STRONG)) for i, (kind, p) in enumerate(WEAK.items())])
    found = docs.select("doc_id", text.alias("text")).select("doc_id", F.array_sort(strong).alias("strong"), weak.alias("weak"))
    outside = F.filter("weak", lambda w: ~F.exists("strong", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    found = stored(found.withColumn("weak", outside), "credentials")

    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.col("part.kind")]
    parts = lambda spans: found.filter("size(weak) > 0").select("doc_id", F.explode(spans).alias("part")).withColumns({"role": role, "from": F.expr(f"part.start div {scope}"), "to": F.expr(f"part.end div {scope}")})
    near = parts(F.concat("strong", "weak")).select("doc_id", F.col("part").alias("near"), F.col("role").alias("near_role"), F.explode(F.sequence(F.col("from") - 1, F.col("to") + 1)).alias("at"))
    completes = (F.greatest("part.start", "near.start") - F.least("part.end", "near.end") <= scope) & (F.col("role") != F.col("near_role")) & ((F.col("role") == "secret") | (F.col("near_role") == "secret"))
    weak_parts = parts("weak").withColumn("at", F.explode(F.sequence("from", "to"))).alias("w")
    linked = (
        weak_parts.join(near.alias("n"), (F.col("w.doc_id") == F.col("n.doc_id")) & (F.col("w.at") == F.col("n.at")) & completes, "left_semi")
        .groupBy("doc_id").agg(F.array_sort(F.collect_set("part")).alias("linked"))
    )
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return found.drop("weak").join(linked, "doc_id", "left").withColumn("linked", F.coalesce("linked", empty))


def span_list(column: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
