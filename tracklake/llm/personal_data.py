"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust their score.

Everything is a column expression on the row's own text, so nothing is moved
between tasks. Patterns never back up over what they have read, which keeps
very long texts and very long words linear.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span in which context words count.
CONTEXT = 40
#: What may stand between the entries of a list, which share their context.
_BETWEEN = r"^(?:[\s,;/|&]|and|or){1,12}$"
CONTEXT_BONUS = 0.3
#: Spans of kinds that patterns alone can't establish need this score.
MIN_SCORE = 0.6


#: Countries by the length of their account numbers.
ACCOUNTS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_ACCOUNT = "|".join(f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}+" for length, countries in ACCOUNTS.items())


@dataclass(frozen=True)
class Kind:
    """``hint`` must occur in a text for the pattern to be tried; ``always``: kept whatever the score."""

    name: str
    hint: str
    pattern: str
    score: float
    context: str
    always: bool = True


KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9]){13,}+", 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile"),
    Kind("iban", "[A-Z][0-9]", rf"(?<![A-Za-z0-9])(?:{_ACCOUNT})(?![A-Za-z0-9])", 0.8, "iban|account|bank", always=False),
    Kind("ssn", r"[0-9]-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.4, "ssn|social security", always=False),
)
BASE = ("email", "ip", "card", "phone")

_OCTETS = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"
_SIGNS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the check of card numbers: every second digit from the right counts double."""
    signs = F.split(F.reverse(digits), "")

    def add(total: Column, k: Column) -> Column:
        value = F.element_at(signs, k + 1).cast("int") * (k % 2 + 1)
        return total + value - F.when(value > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an international account number passes its check: letters as 10 to 35, first four signs last, remainder 1."""
    joined = F.replace(account, F.lit(" "), F.lit(""))
    signs = F.split(F.concat(F.substr(joined, F.lit(5)), F.substring(joined, 1, 4)), "")

    def add(rest: Column, sign: Column) -> Column:
        value = F.instr(F.lit(_SIGNS), sign) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(signs, F.lit(0), add) == 1


def _valid(kind: str, text: Column) -> Column:
    n = F.length(_digits(text))
    return {
        "email": F.lit(True),
        "ip": text.rlike(_OCTETS),
        "card": n.between(14, 19) & luhn(_digits(text)),
        "phone": n.between(10, 15),
        "iban": mod_97(text),
        "ssn": ~text.rlike("^(?:000|666|9)|-00-|-0000$"),
    }[kind]


def _in_context(kind: Kind, parts: Column) -> Column:
    """``parts`` with ``named``: whether a context word is near the span. Few spans fit into so many characters."""
    most = CONTEXT // 5 + 1

    def near(x: Column, k: Column) -> Column:
        first = F.greatest(k - most, F.lit(0))
        earlier = F.transform(F.slice(parts, first + 1, k - first), lambda y: F.concat(y["gap_end"], F.right(y["text"], F.lit(CONTEXT))))
        later = F.transform(F.slice(parts, k + 2, F.lit(most)), lambda y: F.concat(y["gap_start"], F.coalesce(F.left(y["text"], F.lit(CONTEXT)), F.lit(""))))
        before, after = F.right(F.concat(F.array_join(earlier, ""), x["gap_end"]), F.lit(CONTEXT)), F.left(F.array_join(later, ""), F.lit(CONTEXT))
        named = F.lower(F.concat_ws("\n", before, after)).rlike(kind.context)
        good = x["text"].isNotNull() & F.coalesce(_valid(kind.name, x["text"]), F.lit(False))
        return F.struct(x["gap"].alias("gap"), x["text"].alias("text"), x["size"].alias("size"), x["listed"].alias("listed"), good.alias("good"), (good & named).alias("named"))

    return F.transform(parts, near)


def _spans(kind: Kind, order: int, text: Column) -> Column:
    """The confirmed spans of one kind, in order of their place."""
    parts = F.transform(
        F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), 0).alias("found")),
        lambda x: F.struct(
            F.length(x["gap"]).alias("gap"), F.left(x["gap"], F.lit(CONTEXT)).alias("gap_start"), F.right(x["gap"], F.lit(CONTEXT)).alias("gap_end"),
            F.lower(F.left(x["gap"], F.lit(CONTEXT))).rlike(_BETWEEN).alias("listed"), x["found"].alias("text"), F.length(x["found"]).alias("size"),
        ),
    )
    # an array of one, because a name for the parts keeps Spark from working them out again for each span
    parts = F.transform(F.array(parts), lambda x: _in_context(kind, x))[0]

    def place(done: Column, x: Column) -> Column:
        start = done["end"] + x["gap"]
        joined = x["listed"] & done["good"]
        span = F.struct(start.alias("start"), (start + x["size"]).alias("end"), x["text"].alias("text"), joined.alias("joined"), (x["named"] | (joined & done["named"])).alias("named"))
        return F.struct(
            (start + F.coalesce(x["size"], F.lit(0))).alias("end"), x["good"].alias("good"), (x["good"] & span["named"]).alias("named"),
            F.when(x["good"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    def pass_back(done: Column, x: Column) -> Column:
        named = x["named"] | (done["joined"] & done["named"])
        score = F.least(F.lit(kind.score) + F.when(named, CONTEXT_BONUS).otherwise(0.0), F.lit(1.0))
        span = F.struct(x["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"), x["end"].alias("end"), x["text"].alias("text"), score.alias("score"))
        kept = F.lit(kind.always) | (score >= MIN_SCORE)
        return F.struct(x["joined"].alias("joined"), named.alias("named"), F.when(kept, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    no, located = F.lit(False), F.array().cast("array<struct<start:int,end:int,text:string,joined:boolean,named:boolean>>")
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,text:string,score:double>>")
    forward = F.aggregate(parts, F.struct(F.lit(0).alias("end"), no.alias("good"), no.alias("named"), located.alias("spans")), place)["spans"]
    scored = F.aggregate(F.reverse(forward), F.struct(no.alias("joined"), no.alias("named"), none.alias("spans")), pass_back)["spans"]
    return F.when(text.rlike(kind.hint), scored).otherwise(none)


def find_personal_data(rows: DataFrame, text: str = "text", out: str = "personal_data") -> DataFrame:
    """``rows`` with a column ``out``: an array of ``start, order, kind, end, text, score``, sorted by place.

    Places count code points from 0, the end is exclusive. Spans of one kind
    don't overlap; those of different kinds may. Null and empty texts have an
    empty array. An existing column ``out`` is replaced.
    """
    return rows.withColumn(out, F.array_sort(F.concat(*(_spans(kind, k, F.coalesce(F.col(text), F.lit(""))) for k, kind in enumerate(KINDS)))))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def base_spans(spans: Column) -> Column:
    """Those of the kinds that a pattern and a check settle without regard to context."""
    return F.filter(spans, lambda x: reduce(lambda a, b: a | b, (x["kind"] == k for k in BASE)))
