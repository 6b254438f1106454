"""Credentials in texts, and whether they look live, with DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import stored

#: A name for a secret, a colon or equals sign, and the value.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Runs of fewer characters than these can't hold a longer match.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Credentials whose issuer gives them a prefix, and headers of private keys.
ISSUED = r"(?:gh[pousr]_|xox[abprs]-|sk_live_|glpat-)[A-Za-z0-9_-]{16,}|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
KINDS = (("assign", ASSIGN), ("access", ACCESS), ("hex", HEX), ("issued", ISSUED))
SHORTEST_VALUE = 12
#: Matches gathered in one list before lists are joined.
SHORT_LIST = 256


def _spans(text: Column, kind: int, pattern: str) -> Column:
    """The leftmost matches of a pattern, none overlapping: structs of start, kind, end and the matched text.

    Positions are code points.  The text is cut at the matches, and the lengths of the parts are added up.  Adding
    to a list copies it, so matches are gathered in short lists first.
    """
    none = F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>")
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def add(state: Column, part: Column) -> Column:
        start = state.at + F.length(part.gap)
        end = start + F.length(part.match)
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part.match.alias("match"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(part.match.isNull(), state.spans).otherwise(F.concat(state.spans, F.array(span))).alias("spans"))

    def add_list(state: Column, some: Column) -> Column:
        empty = F.struct(state.at.alias("at"), none.alias("spans"))
        return F.aggregate(some, empty, add, lambda own: F.struct(own.at.alias("at"), F.concat(state.lists, F.array(own.spans)).alias("lists")))

    def found(parts: Column) -> Column:
        lists = F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(SHORT_LIST)), lambda at: F.slice(parts, at, SHORT_LIST))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,kind:int,end:int,match:string>>>").alias("lists"))
        return F.flatten(F.aggregate(lists, start, add_list, lambda state: state.lists))

    # As an element of an array, the parts are worked out once, not for each list.
    return F.when(text.rlike(pattern), F.flatten(F.transform(F.array(parts), found))).otherwise(none)


def _value(match: Column, kind: Column) -> Column:
    """The credential in a match: what is assigned, or all of it."""
    return F.when(kind == 0, F.regexp_extract(match, ASSIGN, 2)).otherwise(match)


def secret_spans(text: Column) -> Column:
    """All spans of a text by start, then kind (its place in ``KINDS``); none for null.  Assigned values have 12 characters at least."""
    text = F.coalesce(text, F.lit(""))
    found = F.concat(*(_spans(text, kind, pattern) for kind, (_, pattern) in enumerate(KINDS)))
    return F.array_sort(F.filter(found, lambda x: F.length(_value(x.match, x.kind)) >= SHORTEST_VALUE))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*(F.lit(name) for name, _ in KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x.kind], x.start, x.end)), ",")


def find_secrets(docs: DataFrame, owner: Column, repository: Column, id_column: str = "doc_id", text_column: str = "text", copied_from: int = 3) -> DataFrame:
    """The credentials in each text, told apart by how widely they are copied.

    A credential's hash is counted over the whole corpus by distinct owners and
    repositories.  One that at least ``copied_from`` owners have is an example
    from documentation; one that fewer have looks live, as a text with a secret may
    have been copied.

    Returns the id under its own name, ``found`` (see :func:`secret_spans`),
    ``n_live``, ``n_examples`` and ``most_repositories`` (of any of its
    credentials; 0 without any).  A null owner or repository counts as one of its own.
    """
    row = F.monotonically_increasing_id().alias("row")
    scanned = stored(docs.select(F.col(id_column).alias("id"), owner.alias("owner"), repository.alias("repository"), secret_spans(F.col(text_column)).alias("found"), row), "secrets")
    values = scanned.select("row", F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repository", F.lit("")).alias("repository"), F.explode("found").alias("x"))
    values = values.select("row", "owner", "repository", F.sha2(_value(F.col("x.match"), F.col("x.kind")), 256).alias("hash"))
    held = values.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("held"))
    by_owner = held.groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
    spread = by_owner.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    counts = values.join(spread, "hash").groupBy("row").agg(
        F.count_if(F.col("owners") < copied_from).alias("n_live"), F.count_if(F.col("owners") >= copied_from).alias("n_examples"), F.max("repositories").alias("most_repositories")
    )
    result = scanned.join(counts, "row", "left").na.fill(0, ["n_live", "n_examples", "most_repositories"])
    return result.select(F.col("id").alias(id_column), "found", "n_live", "n_examples", "most_repositories")
