"""Profile payloads: parsing JSON text into typed fields, and the payload contract.

A payload is readable when it is one JSON object without repeated keys.
Fields are read by case-sensitive path from a VARIANT (``try_parse_json``),
so unknown fields are ignored and a missing path or JSON null gives NULL.

Lenient reading (:func:`with_profile_fields`):

* string fields take a JSON string as is, or the text of a number or boolean;
  an object or array gives NULL;
* ``registration_date`` must be a ``yyyy-MM-dd`` string naming a real date;
* ``last_login`` must be an ISO-8601 date-time string with an optional
  fraction and ``Z`` or a ``+hh:mm`` offset; it is kept in UTC, cut to
  microseconds;
* ``preferences`` must be an object; its two fields read as strings.

Strict reading fails the job on the first payload that is not readable or
holds a present field that cannot be read as its type.

:func:`with_contract_violations` lists, per message, the rules of the
payload contract it breaks.

The work is staged in projections (the payload variant, then each field's
variant, then each field's JSON type and text), so every lookup runs once
per row: expressions inside conditional branches are not shared by Spark's
common-subexpression elimination.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import PREFERENCES_TYPE, PROFILE_FIELDS
from ledgerline.sources.tables import stored

# JSON white space, trimmed before checking that a payload is one object.
JSON_SPACE = " \t\n\r"
# A calendar date, as 'yyyy-MM-dd'.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An RFC 3339 / ISO-8601 date-time with optional fraction and a zone.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})\z"
# One '@' with a non-empty local part, a domain holding a dot, no white space.
EMAIL_TEXT = r"^[^@\s]+@[^@\s]*\.[^@\s]*\z"

STRING_FIELDS = ["user_id", "first_name", "last_name", "email", "subscription_level"]
NESTED_FIELDS = ["preferences.language", "preferences.notifications"]
# Required fields of the contract, in the order their codes are listed.
CONTRACT_FIELDS = [
    "user_id",
    "first_name",
    "last_name",
    "email",
    "registration_date",
    "last_login",
    "subscription_level",
    "preferences",
    *NESTED_FIELDS,
]

_T, _V = "_pl_t", "_pl_v"

# A scalar field's text, from its variant {x} and JSON type {k}; NULL for anything else.  A
# variant rounds numbers of many digits and JSON functions give 12.5 for 12.50, so a number is
# spelled as in the payload {text}, where the first one under that name has the same value.
SCALAR_TEXT = r"""
CASE WHEN {k} IS NULL OR {k} = 'VOID' OR startswith({k}, 'OBJECT') OR startswith({k}, 'ARRAY') THEN NULL
     WHEN {k} IN ('STRING', 'BOOLEAN') THEN try_variant_get({x}, '$', 'string')
     WHEN get_json_object({text}, '$.{path}') RLIKE '[.E]'
          AND try_cast(regexp_extract({text}, {spelled}, 1) AS DOUBLE) = try_cast(get_json_object({text}, '$.{path}') AS DOUBLE)
     THEN regexp_extract({text}, {spelled}, 1)
     ELSE get_json_object({text}, '$.{path}') END"""


def _x(path: str) -> str:
    return "_pl_x_" + path.replace(".", "__")


def _k(path: str) -> str:
    return "_pl_k_" + path.replace(".", "__")


def _s(path: str) -> str:
    return "_pl_s_" + path.replace(".", "__")


def _temp_columns(fields: Sequence[str] = CONTRACT_FIELDS) -> list[str]:
    return [_T, _V] + [f(p) for p in fields for f in (_x, _k, _s)]


def wrapped_variant(text: Column) -> Column:
    """The payload wrapped in a one-element JSON array, as VARIANT.

    NULL unless the text is exactly one well-formed JSON object without
    repeated keys.  ``try_parse_json`` stops after the first JSON value, so
    the text is parsed inside ``[`` ``]``: trailing text then fails the
    parse, and a second value shows up as a second element.  Text that closes
    the array itself fails inside an object instead, so where a ``]`` follows a
    ``}`` both have to hold.  Fields are read at ``$[0].<field>``.
    """
    bare = F.btrim(text, F.lit(JSON_SPACE))
    in_object = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}"))).isNotNull()
    whole = F.when(bare.rlike(r"\}\s*\]"), in_object).otherwise(F.lit(True))
    return F.when(bare.startswith("{") & bare.endswith("}") & whole, F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))


def single_value(wrapped: Column) -> Column:
    """``wrapped`` when its array holds exactly one value, else NULL."""
    return F.when(F.try_variant_get(wrapped, "$[1]", "variant").isNull(), wrapped)


def _stage_fields(df: DataFrame, text: Column, fields: Sequence[str] = CONTRACT_FIELDS) -> DataFrame:
    """Add the payload text and variant and, per field, its variant, JSON type and text.

    The expressions are SQL text: built call by call, they would take longer than
    parsing a small batch.
    """
    df = df.withColumn(_T, text).withColumn(_V, wrapped_variant(F.col(_T))).withColumn(_V, single_value(F.col(_V)))
    df = df.withColumns({_x(p): F.expr(f"try_variant_get({_V}, '$[0].{p}', 'variant')") for p in fields})
    df = df.withColumns({_k(p): F.expr(f"schema_of_variant({_x(p)})") for p in fields})
    return df.withColumns({_s(p): F.expr(_scalar_text(p)) for p in fields})


def _scalar_text(path: str) -> str:
    spelled = rf"""r'"{path.split(".")[-1]}"\s*:\s*(-?[0-9][0-9.eE+-]*)'"""
    return SCALAR_TEXT.format(x=_x(path), k=_k(path), text=_T, path=path, spelled=spelled)


def parsed_once(df: DataFrame) -> DataFrame:
    """The same rows, counted as ``parsed_<id>`` in the query's observed metrics.

    The observation keeps later filters and joins on what was read above the parse.
    Catalyst otherwise copies the whole parse into their condition, many times over.
    """
    return df.observe(f"parsed_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("rows"))


def _kind(p: str) -> Column:
    return F.col(_k(p))


def _present(p: str) -> Column:
    """The path exists and holds something other than JSON null."""
    return F.coalesce(_kind(p) != F.lit("VOID"), F.lit(False))


def _container(p: str) -> Column:
    return F.coalesce(_kind(p).startswith("OBJECT") | _kind(p).startswith("ARRAY"), F.lit(False))


def _is_object(p: str) -> Column:
    return F.coalesce(_kind(p).startswith("OBJECT"), F.lit(False))


def _is_string(p: str) -> Column:
    return F.coalesce(_kind(p) == F.lit("STRING"), F.lit(False))


def _date(p: str) -> Column:
    s = F.col(_s(p))
    return F.when(_is_string(p) & s.rlike(DATE_TEXT), F.try_to_date(s, "yyyy-MM-dd"))


def _timestamp(p: str) -> Column:
    s = F.col(_s(p))
    return F.when(_is_string(p) & s.rlike(DATETIME_TEXT), F.upper(s).try_cast("timestamp"))


def _field_values() -> dict[str, Column]:
    values = {p: F.col(_s(p)) for p in STRING_FIELDS}
    values["registration_date"] = _date("registration_date")
    values["last_login"] = _timestamp("last_login")
    values["preferences"] = F.when(
        _is_object("preferences"),
        F.struct(*[F.col(_s(p)).alias(p.split(".")[1]) for p in NESTED_FIELDS]),
    ).cast(PREFERENCES_TYPE)
    return values


def _unreadable(text: Column) -> Column:
    """True when a non-NULL payload cannot be read strictly."""
    bad = [_container(p) for p in STRING_FIELDS]
    bad.append(_present("registration_date") & _date("registration_date").isNull())
    bad.append(_present("last_login") & _timestamp("last_login").isNull())
    bad.append(_present("preferences") & ~_is_object("preferences"))
    bad += [_is_object("preferences") & _container(p) for p in NESTED_FIELDS]
    any_bad = bad[0]
    for b in bad[1:]:
        any_bad = any_bad | b
    return text.isNotNull() & (F.col(_V).isNull() | any_bad)


def with_profile_fields(
    df: DataFrame, text: str = "value_str", strict: bool = False, label: str | None = "recordId"
) -> DataFrame:
    """Add the eight profile fields read from JSON column ``text``.

    With ``strict`` the job fails on the first unreadable payload, naming the
    row's ``label`` column.
    """
    t = F.col(text)
    staged = _stage_fields(df, t)
    if strict:
        lab = F.coalesce(F.col(label).cast("string"), F.lit("?")) if label else F.lit("?")
        staged = staged.where(
            F.when(_unreadable(t), F.raise_error(F.concat(F.lit("unreadable profile payload: "), lab))).otherwise(
                F.lit(True)
            )
        )
    values = _field_values()
    return parsed_once(staged.withColumns({f: values[f] for f in PROFILE_FIELDS}).drop(*_temp_columns()))


def with_login_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``user_id``, ``device`` and ``login_at`` of the login event in the binary message ``value``.

    They are read like a profile's string fields and its ``last_login``; all are
    NULL for a message that isn't UTF-8 text of one JSON object.
    """
    fields = ["user_id", "device", "login_at"]
    text = F.col(value).cast("string")
    staged = _stage_fields(df, F.when(F.is_valid_utf8(text), text), fields)
    read = {"user_id": F.col(_s("user_id")), "device": F.col(_s("device")), "login_at": _timestamp("login_at")}
    return staged.withColumns(read).drop(*_temp_columns(fields))


def object_fields(messages: DataFrame, value: str = "value") -> DataFrame:
    """Every field of the JSON objects in the binary column ``value``, one row each.

    Adds ``path``, the field names from the top joined by '.', and ``type``, the
    JSON type of its value.  Objects directly in objects are entered, arrays
    aren't; messages that aren't UTF-8 text of one object give no row.  One pass
    runs per level of nesting.
    """
    others = [c for c in messages.columns if c != value]
    text = F.col(value).cast("string")
    node = single_value(wrapped_variant(F.when(F.is_valid_utf8(text), text)))
    level = messages.select(*others, F.lit(None).cast("string").alias("path"), node.alias("_node"))
    level = level.withColumn("_node", F.try_variant_get("_node", "$[0]", "variant"))
    out = None
    while True:
        inner = messages.sparkSession.tvf.variant_explode(F.col("_node").outer())
        fields = level.where(F.col("_node").isNotNull()).lateralJoin(inner)
        kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
        fields = stored(fields.select(*others, F.concat_ws(".", "path", "key").alias("path"), _json_type(kind).alias("type"), F.col("value").alias("_node")), "json_fields")
        found = fields.drop("_node")
        out = found if out is None else out.unionByName(found)
        level = fields.where(F.col("type") == "object").drop("type")
        if level.isEmpty():
            return out


def _json_type(kind: Column) -> Column:
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    named = [F.when(kind == k, F.lit(name)) for k, name in names.items()]
    return F.coalesce(*named, F.lit("number"))


def with_contract_violations(df: DataFrame, value: str = "value", name: str = "violations") -> DataFrame:
    """Add ``name``: codes of the contract rules the binary message ``value`` breaks.

    ``unparseable`` (NULL, not UTF-8, not one JSON object, a repeated key)
    stands alone; otherwise ``missing:F`` for absent or null required fields,
    ``type:F`` for present fields of the wrong JSON type, then
    ``format:email``, ``format:registration_date`` and ``format:last_login``
    for string values in the wrong format.  Nested fields are checked only
    when ``preferences`` is an object.
    """
    raw = F.col(value)
    text = raw.cast("string")
    staged = _stage_fields(df, text)
    prefs_obj = _is_object("preferences")

    def applies(p: str) -> Column:
        return prefs_obj if p in NESTED_FIELDS else F.lit(True)

    missing = [F.when(applies(p) & ~_present(p), F.lit(f"missing:{p}")) for p in CONTRACT_FIELDS]
    types = []
    for p in CONTRACT_FIELDS:
        wrong = ~_is_object(p) if p == "preferences" else ~_is_string(p)
        types.append(F.when(applies(p) & _present(p) & wrong, F.lit(f"type:{p}")))
    email = F.col(_s("email"))
    formats = [
        F.when(_is_string("email") & ~email.rlike(EMAIL_TEXT), F.lit("format:email")),
        F.when(_is_string("registration_date") & _date("registration_date").isNull(), F.lit("format:registration_date")),
        F.when(_is_string("last_login") & _timestamp("last_login").isNull(), F.lit("format:last_login")),
    ]
    unparseable = raw.isNull() | ~F.is_valid_utf8(text) | F.col(_V).isNull()
    codes = F.when(unparseable, F.array(F.lit("unparseable"))).otherwise(
        F.array_compact(F.array(*missing, *types, *formats))
    )
    return staged.withColumn(name, codes).drop(*_temp_columns())


def with_unreadable_reason(df: DataFrame, text: str = "value_str", name: str = "reason") -> DataFrame:
    """Add ``name``: why strict reading rejects the payload in ``text``, or NULL.

    ``not_an_object`` when the text is not braces around a JSON object;
    ``malformed_or_repeated_key`` when it does not parse as exactly one
    object without repeated keys; otherwise ``type:F`` or ``format:F`` for
    the first field, in contract order, that cannot be read as its type.
    NULL payloads and readable ones give NULL.
    """
    t = F.col(text)
    staged = _stage_fields(df, t)
    bare = F.btrim(t, F.lit(JSON_SPACE))
    checks = [(p, _container(p), f"type:{p}") for p in STRING_FIELDS]
    checks.append(("registration_date", _present("registration_date") & _date("registration_date").isNull(), "format:registration_date"))
    checks.append(("last_login", _present("last_login") & _timestamp("last_login").isNull(), "format:last_login"))
    checks.append(("preferences", _present("preferences") & ~_is_object("preferences"), "type:preferences"))
    checks += [(p, _is_object("preferences") & _container(p), f"type:{p}") for p in NESTED_FIELDS]
    order = {p: i for i, p in enumerate(CONTRACT_FIELDS)}
    field_reason = F.coalesce(*[F.when(bad, F.lit(code)) for _, bad, code in sorted(checks, key=lambda c: order[c[0]])])
    reason = (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(~(bare.startswith("{") & bare.endswith("}")), F.lit("not_an_object"))
        .when(F.col(_V).isNull(), F.lit("malformed_or_repeated_key"))
        .otherwise(field_reason)
    )
    return parsed_once(staged.withColumn(name, reason).drop(*_temp_columns()))
