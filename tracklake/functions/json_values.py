"""Column expressions over semi-structured (Variant) payload values.

All of these are JVM-side Catalyst expressions, so they run inside the scan
stage with no Python round trip.  Inputs are ``VariantType`` columns produced by
``from_json(..., 'array<variant>')`` or ``variant_get(..., 'variant')``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys tried, in this order, for the readable label of an option-like object.
DISPLAY_KEYS = ("name", "value", "displayName")


def vtype(v: Column) -> Column:
    """Type name of a Variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, OBJECT<...>, ARRAY<...>, VOID."""
    return F.schema_of_variant(v)


def vstr(v: Column, path: str) -> Column:
    """Value at ``path`` cast to string, NULL when missing or not castable."""
    return F.try_variant_get(v, path, "string")


def is_missing(v: Column) -> Column:
    """True for SQL NULL and for JSON null."""
    return v.isNull() | F.is_variant_null(v)


def _is_text_node(n: Column) -> Column:
    return F.coalesce(vstr(n, "$.type") == F.lit("text"), F.lit(False))


def _is_string(n: Column) -> Column:
    return vtype(n) == F.lit("STRING")


def _expand(n: Column) -> Column:
    """One level of rich-text expansion: leaves stay, branches become their children."""
    children = F.try_variant_get(n, "$.content", "array<variant>")
    empty = F.filter(F.array(n), lambda _: F.lit(False))
    return (
        F.when(_is_text_node(n), F.array(n))
        .when(children.isNotNull(), children)
        .when(_is_string(n), F.array(n))
        .otherwise(empty)
    )


def _settled(n: Column) -> Column:
    """True for nodes that expansion keeps as they are (text leaves and plain strings)."""
    no_children = F.try_variant_get(n, "$.content", "array<variant>").isNull()
    return _is_text_node(n) | (no_children & _is_string(n))


def _leaf_text(n: Column) -> Column:
    return F.when(_is_text_node(n), vstr(n, "$.text")).otherwise(vstr(n, "$"))


def rich_text(v: Column) -> Column:
    """Plain text of a rich-text tree.

    The text of every ``{"type": "text"}`` leaf is concatenated in document
    order with no separator; other nodes (mentions, hard breaks, ...) add
    nothing.  A plain string passes through unchanged, an object without text
    leaves gives ``''`` and any other JSON value gives NULL.

    The tree is expanded level by level with higher-order functions, which keeps
    document order and needs no UDF. A value has at most as many levels as it
    names ``content``; once every node is a leaf, the remaining ones cost nothing.
    """
    t = vtype(v)
    levels = F.regexp_count(F.to_json(v), F.lit('"content"'))

    def state(nodes: Column) -> Column:
        return F.struct(nodes.alias("nodes"), F.forall(nodes, _settled).alias("done"))

    leaves = F.aggregate(
        F.sequence(F.lit(0), levels),
        F.struct(F.array(v).alias("nodes"), F.lit(False).alias("done")),
        lambda acc, _: F.when(acc["done"], acc).otherwise(state(F.flatten(F.transform(acc["nodes"], _expand)))),
    )["nodes"]
    text = F.array_join(F.transform(leaves, _leaf_text), "")
    return (
        F.when(is_missing(v), F.lit(None).cast("string"))
        .when(t == F.lit("STRING"), vstr(v, "$"))
        .when(t.startswith("OBJECT"), text)
        .otherwise(F.lit(None).cast("string"))
    )


def is_doc(v: Column) -> Column:
    """True when the value is an object whose ``type`` is ``doc``."""
    return F.coalesce(vstr(v, "$.type") == F.lit("doc"), F.lit(False))


def rich_text_if_doc(v: Column) -> Column:
    """Flatten only rich-text documents; a string stays, other values become JSON text."""
    return (
        F.when(is_missing(v), F.lit(None).cast("string"))
        .when(is_doc(v), rich_text(v))
        .when(vtype(v) == F.lit("STRING"), vstr(v, "$"))
        .otherwise(F.to_json(v))
    )


def display_key(v: Column) -> Column:
    """First non-empty string among an object's name, value and displayName keys."""
    picks = []
    for key in DISPLAY_KEYS:
        sub = F.try_variant_get(v, f"$.{key}", "variant")
        picks.append(
            F.when((vtype(sub) == F.lit("STRING")) & (vstr(sub, "$") != F.lit("")), vstr(sub, "$"))
        )
    return F.coalesce(*picks)


def number_text(v: Column) -> Column:
    """A JSON number written the way it was landed: ``5.0`` stays ``5.0``, ``7`` stays ``7``.

    Variant keeps integers as BIGINT and decimals as DECIMAL with trailing zeros
    dropped, so an integral decimal gets its ``.0`` back.  Values too large or
    too small for a decimal come back as DOUBLE and are written in exponent
    form (``1e+16``).
    """
    t = vtype(v)
    s = vstr(v, "$")
    as_double = F.try_variant_get(v, "$", "double")
    plain = F.regexp_replace(
        F.regexp_replace(F.format_number(as_double, 10).cast("string"), ",", ""), r"0+$", ""
    )
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    mantissa = F.regexp_replace(F.regexp_extract(s, r"^(-?[0-9.]+)[eE]", 1), r"\.0$", "")
    exponent = F.regexp_extract(s, r"[eE](-?)([0-9]+)$", 2)
    exp_sign = F.when(F.regexp_extract(s, r"[eE](-?)", 1) == F.lit("-"), F.lit("-")).otherwise(F.lit("+"))
    scientific = F.concat(mantissa, F.lit("e"), exp_sign, F.lpad(exponent, 2, "0"))
    return (
        F.when(t.startswith("DECIMAL") & ~s.contains("."), F.concat(s, F.lit(".0")))
        .when(t.startswith("DECIMAL"), s)
        .when(
            t.isin("DOUBLE", "FLOAT") & s.rlike("[eE]"),
            F.when((F.abs(as_double) >= F.lit(1e16)) | (F.abs(as_double) < F.lit(1e-4)), scientific).otherwise(plain),
        )
        .otherwise(s)
    )


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def value_text(v: Column) -> Column:
    """Full-fidelity text of a custom-field value.

    A string as is; a rich-text document flattened; a number as written;
    a boolean ``true``/``false``; objects and arrays as JSON text.
    """
    t = vtype(v)
    return (
        F.when(is_missing(v), F.lit(None).cast("string"))
        .when(t == F.lit("STRING"), vstr(v, "$"))
        .when(is_doc(v), rich_text(v))
        .when(_is_number(t), number_text(v))
        .otherwise(F.to_json(v))
    )


def display_value(v: Column) -> Column:
    """Best-effort readable label of a custom-field value.

    A string or document gives its text; an object its display key; an array
    the display keys of its object elements joined with ``", "`` (NULL when
    none); a number as written; a boolean ``True``/``False``; anything else NULL.
    """
    t = vtype(v)
    labels = F.filter(
        F.transform(F.try_variant_get(v, "$", "array<variant>"), display_key),
        lambda x: x.isNotNull(),
    )
    boolean = F.try_variant_get(v, "$", "boolean")
    return (
        F.when(is_missing(v), F.lit(None).cast("string"))
        .when(t == F.lit("STRING"), vstr(v, "$"))
        .when(is_doc(v), rich_text(v))
        .when(t.startswith("OBJECT"), display_key(v))
        .when(t.startswith("ARRAY"), F.when(F.size(labels) > 0, F.array_join(labels, ", ")))
        .when(t == F.lit("BOOLEAN"), F.when(boolean, F.lit("True")).otherwise(F.lit("False")))
        .when(_is_number(t), number_text(v))
        .otherwise(F.lit(None).cast("string"))
    )


def option_value(v: Column) -> Column:
    """An option object's ``value``; a scalar passes through as text."""
    return (
        F.when(is_missing(v), F.lit(None).cast("string"))
        .when(vtype(v).startswith("OBJECT"), vstr(v, "$.value"))
        .when(vtype(v) == F.lit("STRING"), vstr(v, "$"))
        .when(_is_number(vtype(v)), number_text(v))
        .otherwise(F.to_json(v))
    )


def truthy_id(v: Column) -> Column:
    """An id as text, NULL when it is missing, JSON null, numeric 0 or the empty string.

    The text ``'0'`` counts as an id; the number ``0`` does not.
    """
    t = vtype(v)
    s = vstr(v, "$")
    return (
        F.when(is_missing(v), F.lit(None).cast("string"))
        .when((t == F.lit("STRING")) & (s == F.lit("")), F.lit(None).cast("string"))
        .when(_is_number(t) & (F.try_variant_get(v, "$", "double") == F.lit(0.0)), F.lit(None).cast("string"))
        .when(t == F.lit("BOOLEAN"), F.when(F.try_variant_get(v, "$", "boolean"), F.lit("True")))
        .otherwise(s)
    )
